"""Text cleaning and tokenisation as native column expressions (no per-row
Python): regular expressions, array functions and higher-order lambdas."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words of the NLTK corpus (179 words, lower-case), in the
# corpus's own order; the default list removed by ``clean_tokens``.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've",
    "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself",
    "she", "she's", "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them",
    "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "that'll",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has",
    "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once",
    "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "don't", "should", "should've", "now",
    "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't", "haven", "haven't", "isn",
    "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn", "needn't", "shan", "shan't",
    "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
]

URL_PATTERN = r"https?://\S*"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
WORD_RUN_2 = r"[\p{L}\p{N}_]{2,}"
LETTER_DIGIT_RUN = r"[\p{L}\p{N}]+"


def clean_tokens(text: Column, stop_words: Sequence[str] | None = ENGLISH_STOP_WORDS) -> Column:
    """Tokens of a post: links and digits removed, lower-cased, split on runs
    of non-word characters, empty tokens and stop words dropped; null text
    gives an empty array."""
    t = F.regexp_replace(text, URL_PATTERN, "")
    t = F.regexp_replace(t, "[0-9]", "")
    t = F.lower(t)
    parts = F.split(t, NON_WORD_RUN)
    stop = list(stop_words or [])
    if stop:
        kept = F.filter(parts, lambda w: (F.length(w) > 0) & ~w.isin(stop))
    else:
        kept = F.filter(parts, lambda w: F.length(w) > 0)
    return F.coalesce(kept, F.array().cast("array<string>"))


def word_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN_2), 0)


def letter_digit_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_DIGIT_RUN), 0)


def ngrams(tokens: Column, n: int) -> Column:
    """All n-grams (tokens joined by one blank); empty when fewer than n tokens."""
    last = F.size(tokens) - F.lit(n)
    starts = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: i <= last)
    return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))


def _fix_stem(s: Column) -> Column:
    """After removing -ed/-ing: restore a final e after at/bl/iz and undouble
    a final double consonant (other than l, s, z)."""
    return (F.when(s.rlike("(at|bl|iz)$"), F.concat(s, F.lit("e")))
             .when(s.rlike("([^aeioulsz])\\1$"), F.regexp_replace(s, ".$", ""))
             .otherwise(s))


def light_stem(t: Column) -> Column:
    """A light suffix-stripping stemmer for lower-case tokens: plural forms
    (sses -> ss, ies -> i, s -> '' unless ss), then eed -> ee after a
    vowel-consonant pair, and -ed / -ing removed when the rest holds a vowel,
    with the usual e-restoration and undoubling."""
    s1 = (F.when(t.endswith("sses"), F.regexp_replace(t, "sses$", "ss"))
           .when(t.endswith("ies"), F.regexp_replace(t, "ies$", "i"))
           .when(t.endswith("ss"), t)
           .when(t.endswith("s"), F.regexp_replace(t, "s$", ""))
           .otherwise(t))
    ed_stem = F.regexp_extract(s1, "^(.*[aeiou].*)ed$", 1)
    ing_stem = F.regexp_extract(s1, "^(.*[aeiou].*)ing$", 1)
    return (F.when(s1.endswith("eed"),
                   F.when(s1.rlike("[aeiou][^aeiou].*eed$"), F.regexp_replace(s1, "eed$", "ee"))
                    .otherwise(s1))
             .when(F.length(ed_stem) > 0, _fix_stem(ed_stem))
             .when(F.length(ing_stem) > 0, _fix_stem(ing_stem))
             .otherwise(s1))
