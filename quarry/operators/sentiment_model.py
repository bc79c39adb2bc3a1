"""Three-class sentiment model on fixed word-vector features.

Feature steps, all within a row: clean the text, map the first
ten tokens to vocabulary ids (unknown words to a reserved id, padded), and
concatenate the ids' fixed word vectors into one 500-value feature vector.
The classifier is MLlib multinomial logistic regression, trained as a Spark
job; its per-iteration loss is kept.

``save`` writes everything needed to score new text -- the word-vector table,
the fitted classifier and the feature parameters -- into one folder, and
``load`` rebuilds an identical model from it.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import ENGLISH_STOP_WORDS, clean_tokens

UNSCORED_CLASS = 1


class SentimentModel:
    def __init__(self, vectors: DataFrame, classifier: PipelineModel, params: dict):
        self.vectors = vectors
        self.classifier = classifier
        self.params = params

    # -- features -------------------------------------------------------------------
    @staticmethod
    def features(docs: DataFrame, text_col: str, vectors: DataFrame, params: dict) -> DataFrame:
        """``docs`` with a column ``features``.  The word vectors are part of the
        model and go to every task, so that no text has to move."""
        known = vectors.select("word_id", "word", "vector").toPandas().sort_values("word_id") \
                       .drop_duplicates("word_id")
        length, dim = params["length"], params["dim"]
        # One more row, of zeros, for ids without a vector.
        table = np.zeros((len(known) + 1, dim), np.float32)
        if len(known):
            table[:-1] = np.stack(known.vector)
        rows = {int(word_id): row for row, word_id in enumerate(known.word_id)}
        pad, unknown = (rows.get(params[name], len(known)) for name in ("pad_id", "unknown_id"))
        # Of equal words, the one with the smallest id counts.
        words = known.reset_index(drop=True).word.dropna().drop_duplicates()
        shared = docs.sparkSession.sparkContext.broadcast((pa.array(words, pa.string()), words.index.to_numpy(), table))

        @F.arrow_udf("array<float>")
        def embed(tokens: pa.Array) -> pa.Array:
            word, row, vector = shared.value
            count = pc.list_value_length(tokens).fill_null(0).to_numpy()
            found = pc.index_in(tokens.flatten(), value_set=word).fill_null(-1).to_numpy()
            ids = np.full((len(tokens), length), pad)
            ids[np.arange(length) < count[:, None]] = np.where(found < 0, unknown, np.append(row, unknown)[found])
            values = pa.array(vector[ids].ravel())
            return pa.ListArray.from_arrays(pa.array(np.arange(len(tokens) + 1) * length * dim, pa.int32()), values)

        tokens = F.slice(clean_tokens(F.col(text_col), params["stop_words"]), 1, length)
        return docs.withColumn("features", array_to_vector(embed(tokens)))

    # -- training ----------------------------------------------------------------------
    @classmethod
    def fit(cls, docs: DataFrame, text_col: str, label_col: str,
            vectors: DataFrame, max_iter: int = 100, reg: float = 1e-4, tol: float = 1e-4,
            length: int = 10, pad_id: int = 0, dim: int = 50,
            stop_words=tuple(ENGLISH_STOP_WORDS)) -> "SentimentModel":
        unknown = vectors.agg(F.max("word_id")).first()[0]
        params = {"length": length, "pad_id": pad_id, "unknown_id": int(unknown), "dim": dim,
                  "stop_words": list(stop_words)}
        train = cls.features(docs.select(text_col, F.col(label_col).cast("double").alias("label")), text_col,
                             vectors, params).select("features", "label")
        lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                maxIter=max_iter, regParam=reg, standardization=True, tol=tol)
        model = Pipeline(stages=[lr]).fit(train)
        return cls(vectors, model, params)

    @property
    def loss_history(self) -> list[float]:
        return list(self.classifier.stages[-1].summary.objectiveHistory)

    # -- scoring -----------------------------------------------------------------------
    def transform(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Adds prediction and p0, p1, p2 (class probabilities); null text is
        unscorable and gets class 1 with null probabilities and scored false."""
        feats = self.features(docs.select(F.struct("*").alias("__doc"), F.col(text_col).alias("__text")), "__text",
                              self.vectors, self.params)
        known = F.col("__text").isNotNull()
        prob = F.when(known, vector_to_array("probability"))
        return self.classifier.transform(feats).select(
            "__doc.*", F.when(known, F.col("prediction").cast("int")).otherwise(UNSCORED_CLASS).alias("prediction"),
            prob[0].alias("p0"), prob[1].alias("p1"), prob[2].alias("p2"), known.alias("scored"))

    # -- persistence -------------------------------------------------------------------
    def save(self, path: str) -> None:
        spark = self.vectors.sparkSession
        self.vectors.write.mode("overwrite").parquet(f"{path}/word_vectors")
        self.classifier.write().overwrite().save(f"{path}/classifier")
        spark.createDataFrame([(json.dumps(self.params),)], "params string") \
             .coalesce(1).write.mode("overwrite").text(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        vectors = spark.read.parquet(f"{path}/word_vectors")
        classifier = PipelineModel.load(f"{path}/classifier")
        params = json.loads(spark.read.text(f"{path}/params").first()[0])
        return cls(vectors, classifier, params)
