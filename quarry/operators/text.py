"""Corpus operators over (document id, text) tables.

Documents become long (doc, term, n) tables; vocabularies, document
frequencies and models are term-keyed tables joined back by term.  Nothing is
collected: the vocabulary is a DataFrame, and the join strategy (broadcast or
shuffle) is left to adaptive execution, which sees its real size.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import ngrams


def term_counts(docs: DataFrame, doc_col: str, tokens: Column, term: str = "term") -> DataFrame:
    """(doc, term, n) for every term occurring in a document."""
    return docs.select(doc_col, F.explode(tokens).alias(term)) \
               .groupBy(doc_col, term).agg(F.count(F.lit(1)).alias("n"))


def ngram_counts(docs: DataFrame, doc_col: str, tokens: Column, max_n: int) -> DataFrame:
    """(doc, ngram, size, n) for all n-grams of length 1..max_n.

    Each text is split once, not again for every n-gram.  Documents are brought
    together by id as tokens, so their many n-grams are counted where they arise
    and never shuffled."""
    def tagged(k):
        return F.transform(ngrams(F.col("__tokens"), k),
                           lambda g: F.struct(g.alias("ngram"), F.lit(k).alias("size")))
    grams = F.flatten(F.array(*[tagged(k) for k in range(1, max_n + 1)]))
    return docs.select(doc_col, tokens.alias("__tokens")).repartition(doc_col).select(doc_col, F.inline(grams)) \
               .groupBy(doc_col, "ngram", "size").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(counts: DataFrame, term: str = "term") -> DataFrame:
    return counts.groupBy(term).agg(F.count(F.lit(1)).alias("df"))


def min_df_threshold(min_df, n_docs: Column) -> Column:
    """An int is a document count; a float in (0, 1) a share of documents."""
    if isinstance(min_df, float) and 0 < min_df < 1:
        return F.ceil(F.lit(min_df) * n_docs)
    return F.lit(int(min_df))


def vocabulary(counts: DataFrame, n_docs: Column, min_df=1, term: str = "term") -> DataFrame:
    """Terms with document frequency >= min_df, numbered from 0 in binary order.

    The numbering is a distributed sort of the vocabulary with per-partition
    offsets, so a vocabulary of any size is numbered without a single task.
    """
    from quarry.operators.ranking import row_numbers
    df = document_frequency(counts, term).filter(F.col("df") >= min_df_threshold(min_df, n_docs))
    return row_numbers(df, [F.col(term)], "term_index") \
        .select(term, "df", F.col("term_index").cast("int"))


def tfidf_weights(counts: DataFrame, doc_col: str, n_docs: Column, term: str = "term",
                  known: DataFrame | None = None) -> DataFrame:
    """Smoothed idf ln((1 + N) / (1 + df)) + 1 times tf, L2-normalised per document.

    ``known`` (term, df) gives the terms and their document frequencies, by
    default those of ``counts`` itself; other terms are ignored."""
    df = known if known is not None else document_frequency(counts, term)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    weighted = counts.join(df, term).withColumn("__w", F.col("n") * idf)
    norm = F.sqrt(F.sum(F.col("__w") * F.col("__w")).over(Window.partitionBy(doc_col)))
    return weighted.select(doc_col, term, (F.col("__w") / norm).alias("tfidf"))


def sparse_features(docs: DataFrame, doc_col: str, weights: DataFrame, size: int, name: str = "features") -> DataFrame:
    """``docs`` with a sparse vector of its (doc, term_index, weight) rows; a
    document without any has a vector of zeros."""
    entries = F.array_sort(F.collect_list(F.struct("term_index", "weight")))
    grouped = weights.groupBy(doc_col).agg(entries.alias("__e"))
    parts = {"type": F.lit(0), "size": F.lit(size),
             "indices": F.coalesce("__e.term_index", F.array().cast("array<int>")),
             "values": F.coalesce("__e.weight", F.array().cast("array<double>"))}
    # The vector type is read from its JSON form, which keeps the work in Spark.
    vector = F.from_json(F.to_json(F.struct(F.struct(*[c.alias(k) for k, c in parts.items()]).alias("v"))),
                         T.StructType([T.StructField("v", VectorUDT())]))
    return docs.join(grouped, doc_col, "left").withColumn(name, vector["v"]).drop("__e")


def dictionary_forms(words: DataFrame, word: str = "word", least: int = 4) -> DataFrame:
    """``word, lemma`` for every distinct word: the shortest word of ``least``
    characters or more that it begins with, or itself.

    Each word is looked up by its own beginnings, an equi-join, instead of
    being compared with all others.
    """
    distinct = words.select(F.col(word).alias("word")).where("word IS NOT NULL").distinct()
    starts = distinct.where(F.length("word") > least).select(
        "word", F.explode(F.transform(F.sequence(F.lit(least), F.length("word") - 1),
                                      lambda n: F.substr("word", F.lit(1), n))).alias("start"))
    found = starts.join(distinct.select(F.col("word").alias("start")), "start").groupBy("word").agg(
        F.min_by("start", F.length("start")).alias("lemma"))
    return distinct.join(found, "word", "left").select("word", F.coalesce("lemma", "word").alias("lemma"))


def frequency_cdf(counts: DataFrame, term: str = "term") -> DataFrame:
    """Per distinct document frequency: number of terms and the cumulative
    share (terms with df <= value, minus 1) / (V - 1)."""
    per = document_frequency(counts, term).groupBy("df").agg(F.count(F.lit(1)).alias("terms"))
    run = Window.orderBy("df").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    v = F.sum("terms").over(total)
    cum = F.sum("terms").over(run)
    return per.select("df", "terms",
                      F.when(v == 1, F.lit(1.0)).otherwise((cum - 1) / (v - 1)).alias("cdf"))


def top_terms(tokens_df: DataFrame, tokens: Column, k: int, term: str = "token") -> DataFrame:
    """The k most frequent tokens (ties by token), rank from 1."""
    counts = tokens_df.select(F.explode(tokens).alias(term)).groupBy(term) \
                      .agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(term)).limit(k)
    return top.select(term, "n", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(term)))
                      .cast("int").alias("rank"))


def lookup_ids(docs: DataFrame, doc_col: str, tokens: Column, vocab: DataFrame, length: int,
               pad_id: int, unknown_id: Column) -> DataFrame:
    """First ``length`` tokens mapped to vocabulary ids (smallest id of an
    equal word), unknown tokens to ``unknown_id``, right-padded with
    ``pad_id``; plus n_tokens and n_unknown.

    Tokens are exploded with their positions, joined to the word -> id table,
    and regrouped per document; each group holds at most ``length`` rows.
    """
    words = vocab.groupBy("word").agg(F.min("word_id").alias("__wid"))
    pos = docs.select(doc_col, F.posexplode(F.slice(tokens, 1, length)).alias("__pos", "__tok"))
    matched = pos.join(words, F.col("__tok") == F.col("word"), "left") \
                 .select(doc_col, "__pos", F.coalesce(F.col("__wid"), unknown_id).alias("__id"),
                         F.col("__wid").isNull().alias("__unk"))
    grouped = matched.groupBy(doc_col).agg(
        F.array_sort(F.collect_list(F.struct("__pos", "__id", "__unk"))).alias("__pairs"))
    ids = F.transform(F.col("__pairs"), lambda p: p.getField("__id"))
    n_tok = F.coalesce(F.size("__pairs"), F.lit(0))
    with_ids = docs.select(doc_col).join(grouped, doc_col, "left")
    ids = F.coalesce(ids, F.array().cast("array<int>"))
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), F.lit(length) - F.size(ids)))
    n_unknown = F.coalesce(F.size(F.filter(F.col("__pairs"), lambda p: p.getField("__unk"))), F.lit(0))
    return with_ids.select(doc_col, padded.cast("array<int>").alias("ids"),
                           n_tok.cast("int").alias("n_tokens"), n_unknown.cast("int").alias("n_unknown"))


def embed_ids(id_rows: DataFrame, doc_col: str, vectors: DataFrame, dim: int) -> DataFrame:
    """Concatenate the vectors of each document's ids in position order; an id
    without a vector contributes ``dim`` zeros."""
    pos = id_rows.select(doc_col, F.posexplode("ids").alias("__pos", "__id"))
    joined = pos.join(vectors.select(F.col("word_id").alias("__id"), "vector"), "__id", "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    vec = F.coalesce(F.col("vector"), zeros)
    grouped = joined.groupBy(doc_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("__pos"), vec.alias("__v")))).alias("__pairs"))
    return grouped.select(doc_col, F.flatten(F.transform("__pairs", lambda p: p.getField("__v")))
                          .cast("array<float>").alias("features"))


def normalize_tokens(docs: DataFrame, doc_col: str, tokens: Column,
                     lemmas: DataFrame | None = None) -> DataFrame:
    """(doc, tokens) with every token stemmed and, when a lemma table
    (word, lemma) is supplied, replaced by the lemma of its stem.

    Stemming is a column expression applied with ``transform`` -- no shuffle.
    Lemmas are looked up once per distinct stem: tokens are exploded with
    their positions, joined to the stem -> lemma table, and regrouped per
    document in their original order (each group is one document's tokens).
    """
    from quarry.functions.text import light_stem
    stemmed = docs.select(doc_col, F.transform(tokens, light_stem).alias("tokens"))
    if lemmas is None:
        return stemmed
    pos = stemmed.select(doc_col, F.posexplode("tokens").alias("__pos", "__stem"))
    table = lemmas.groupBy(F.col("word").alias("__stem")).agg(F.min("lemma").alias("__lemma"))
    mapped = pos.join(table, "__stem", "left") \
                .select(doc_col, "__pos", F.coalesce("__lemma", "__stem").alias("__tok"))
    grouped = mapped.groupBy(doc_col).agg(F.array_sort(F.collect_list(F.struct("__pos", "__tok"))).alias("__p"))
    out = stemmed.select(doc_col).join(grouped, doc_col, "left")
    return out.select(doc_col, F.coalesce(F.transform("__p", lambda p: p.getField("__tok")),
                                          F.array().cast("array<string>")).alias("tokens"))
