"""Document quality by a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import written

TREES = 12
DEPTH = 3
# Strength of the penalty that leaves few rules with a weight.
LASSO = 5e-4
DECISION = 0.3

STATISTICS = ("words", "lines", "mean_word", "long_words", "distinct_words", "top_word", "repeated_neighbours",
              "distinct_lines", "capitals", "digits", "symbols", "exclamations", "bars", "line_ends", "wordless")
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{}~"
_MARKS = _DIGITS + bytes(c for c in range(33, 128) if not chr(c).isalnum())


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS``; shares are of words, lines or bytes."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.split(b"\n")
    if not words:
        return [0.0] * len(STATISTICS)
    counts = Counter(words)
    size, count = len(raw), len(words)

    def share(characters: bytes) -> float:
        return (size - len(raw.translate(None, characters))) / size

    return [float(count), float(len(lines)), sum(map(len, words)) / count, sum(len(w) > 20 for w in words) / count,
            len(counts) / count, max(counts.values()) / count,
            sum(a == b for a, b in zip(words, words[1:])) / count, len(set(lines)) / len(lines),
            share(_CAPITALS), share(_DIGITS), share(_SYMBOLS), share(b"!"), share(b"|"),
            sum(line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
            sum(not word.translate(None, _MARKS) for word in words) / count]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([text_statistics(text.as_py()) for text in batch.column(1)]).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(column) for column in values.T.copy()]], ["doc_id", *STATISTICS])


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``STATISTICS`` for every row, written to shared storage.
    A text without words has zeros."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return written(rows.mapInArrow(_measured, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)),
                   "text-statistics")


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons ``(statistic, above, bound)``."""

    parts: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, [
            F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in self.parts])


@dataclass
class RuleModel:
    rules: list[tuple[Rule, float]]
    bias: float

    def column(self) -> Column:
        """The score as one column expression."""
        margin = reduce(Column.__add__, [
            F.when(rule.column(), F.lit(weight)).otherwise(0.0) for rule, weight in self.rules], F.lit(self.bias))
        return 1 / (1 + F.exp(-margin))


_LINE = re.compile(r"( *)(?:(If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict)")


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root towards a leaf of the trees that MLlib describes."""
    rules, path = set(), []
    for indent, branch, feature, sign, bound in _LINE.findall(description):
        if not branch:
            continue
        path = [(depth, part) for depth, part in path if depth < len(indent)]
        path.append((len(indent), (STATISTICS[int(feature)], sign == ">", float(bound))))
        rules.add(Rule(tuple(part for _, part in path)))
    return rules


def fit_quality(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                label_column: str = "quality") -> RuleModel:
    """Learn rules and their weights from all labelled documents.

    Boosted trees propose the rules; a logistic model with a lasso penalty
    weighs them, and rules without weight are dropped.  Null labels teach
    nothing.  Without labels of both kinds every document scores the share of
    label 1.
    """
    known = (labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("doc_id"))
             .agg(F.max(F.col(label_column).cast("double")).alias("label")))
    examples = written(statistics.join(known, "doc_id"), "labelled-statistics")
    positive, total = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    share = (positive + 0.5) / (total + 1)
    if not 0 < positive < total:
        return RuleModel([], float(np.log(share / (1 - share))))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, labelCol="label").fit(vectors)
    rules = sorted(tree_rules(trees.toDebugString), key=repr)
    held = written(examples.select("label", *[
        rule.column().cast("double").alias(f"rule_{k}") for k, rule in enumerate(rules)]), "rule-values")
    vectors = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    fitted = LogisticRegression(labelCol="label", regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(vectors)
    weighted = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients.toArray()) if w]
    return RuleModel(weighted, float(fitted.intercept))


def quality_scores(statistics: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``document_statistics``."""
    scored = statistics.select("doc_id", model.column().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
