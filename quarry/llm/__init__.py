"""Operators that prepare documents, pages, vectors and conversations for
training language models.  Nothing else in the library imports this package."""
