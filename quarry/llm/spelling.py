"""Spelling variants of a corpus's words, through rotations of each word.

Every word gets an end mark and is turned in all ways.  Two words that differ
in one letter share a rotation that has this letter last, and a word that lacks
the letter is that rotation without it.  So sorting the rotations without their
last letter brings all words together that are one edit apart.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import written

LEAST_LETTERS = 5
LEAST_USES = 3
# How many times as often as a word its form has to be used.
DOMINANCE = 2

_END = "\n"


def word_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, word`` for every use of a word in whole texts: runs of Latin
    letters up to U+00FF, with A-Z in lower case.  Null texts have none."""
    lower = F.translate(text_column, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(
        F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """Each word's rotations, whole and without the last letter.

    ``insertable`` marks the rotations that an insertion or deletion may use:
    in a run of equal letters only the first counts, so that no pair of words
    is found twice.
    """
    turned, length = F.concat("word", F.lit(_END), "word"), F.length("word")
    whole = F.transform(F.sequence(F.lit(1), length + 1), lambda k: F.struct(
        F.substr(turned, k, length + 1).alias("rotation"), F.lit(False).alias("cut"), F.lit(True).alias("insertable")))
    cut = F.transform(F.sequence(F.lit(1), length), lambda k: F.struct(
        F.substr(turned, k + 1, length).alias("rotation"), F.lit(True).alias("cut"),
        ((k == 1) | (F.substr("word", k, F.lit(1)) != F.substr("word", k - 1, F.lit(1)))).alias("insertable")))
    return words.select("word", "n", F.inline(F.concat(whole, cut)))


def near_words(words: DataFrame) -> DataFrame:
    """For each word that is one edit from another: ``word, n_near, form_n,
    near``, the number of such words and the most used of them (ties: first in
    code-point order).

    ``words`` has distinct non-empty words without line breaks and their uses
    ``n``.  Words that share a rotation differ in one letter at one place, so a
    group is never larger than the alphabet.
    """
    group = Window.partitionBy("rotation")
    together = F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "cut", "insertable")).over(group)
    near = F.filter("together", lambda other: (other.word != F.col("word")) & F.when(
        other.cut & F.col("cut"), True).otherwise(other.insertable & F.col("insertable")))
    return (_rotations(words).withColumn("together", together).where(F.size("together") > 1)
            .select("word", near.alias("near")).where(F.size("near") > 0)
            .groupBy("word").agg(
                F.sum(F.size("near")).alias("n_near"),
                F.min(F.array_min(F.transform("near", lambda other: F.struct(other.rank, other.word)))).alias("best"))
            .select("word", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms.  Uses grow along a chain, so it
    ends; each pass doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(uses: DataFrame, word_column: str = "word", least_letters: int = LEAST_LETTERS,
                      least_uses: int = LEAST_USES, dominance: float = DOMINANCE) -> DataFrame:
    """Group the words of a corpus by spelling.

    ``uses`` has one row per use of a word.  Returns, for each distinct word of
    ``least_letters`` code points or more with ``least_uses`` or more uses:
    ``word``, ``form`` (the most used word one insertion, deletion or
    replacement away, if used ``dominance`` times as often, else null),
    ``root`` (the end of the chain of forms, the word itself without one),
    ``n`` (uses), ``n_near`` (words one edit away) and ``form_n``.

    Null and shorter words are ignored, as are other columns; an empty table
    gives no rows.
    """
    words = written(
        uses.select(F.col(word_column).alias("word")).where(F.length("word") >= max(1, least_letters))
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses), "words")
    formed = F.col("form_n") >= dominance * F.col("n")
    known = written(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near")).alias("form"),
        F.when(formed, F.col("form_n")).alias("form_n")), "near-words")
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
