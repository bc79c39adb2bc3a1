"""The package's jobs over a folder of tables, each with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import (decontamination, embedding_links, lexical_search, main_text, mixing, near_duplicates,
                        personal_data, pivot_search, quality_rules, token_shards, toxicity)
from quarry.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fixed-size token sequences in training order."""
    return token_shards.training_sequences(
        read_table(spark, tables_dir, "documents"), token_shards.read_ranks())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edits."""
    return decontamination.benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes of each document."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mixed_sizes(docs, mixing.cycled_weights(docs, "source"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all vectors by cosine."""
    return embedding_links.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def learnable(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.where(toxicity.hash_fold("doc_id", folds) != held_out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, learnable(read_table(spark, tables_dir, "labels"), 4, 2))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (toxicity.hash_fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, by a model that has not seen the labels of a fifth of them."""
    statistics = quality_rules.document_statistics(read_table(spark, tables_dir, "documents"))
    model = quality_rules.fit_quality(statistics, learnable(read_table(spark, tables_dir, "labels"), 5, 0))
    return quality_rules.quality_scores(statistics, model).select(
        "doc_id", (toxicity.hash_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, counted, digested and listed."""
    return personal_data.span_digests(personal_data.personal_spans(read_table(spark, tables_dir, "documents")))


# The twenty documents with the highest word scores for each benchmark item.
BENCHMARK_SEARCH_SQL = r"""
WITH held AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
times AS (SELECT doc_id, term, count(*) AS tf FROM held GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS length FROM held GROUP BY ALL),
sizes AS (SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM held),
weights AS (
  SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
  FROM times, sizes GROUP BY term, documents),
scores AS (
  SELECT item_id, doc_id, sum(weight * ((1000000000 * tf)
    // (1000 * tf + 12 * (75 + (25 * length * documents) // terms))))::BIGINT AS score
  FROM asked JOIN weights USING (term) JOIN times USING (term) JOIN lengths USING (doc_id), sizes
  GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best by their words."""
    index = lexical_search.build_index(read_table(spark, tables_dir, "documents"))
    return lexical_search.ranked_documents(index, read_table(spark, tables_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return pivot_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
