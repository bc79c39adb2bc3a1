"""Census preparation: headerless survey text named from a header file,
typed, labelled, and handed to later stages through a written checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans._census_schema import CENSUS_COLUMNS
from quarry.plans.census import NOMINAL_CODES, POSITIVE_LABEL
from quarry.sources.files import read_headerless_csv


def type_census(raw: DataFrame) -> DataFrame:
    """Label, nominal codes as text, sampling weight truncated to int."""
    out = raw
    for c in NOMINAL_CODES:
        if c in out.columns:
            out = out.withColumn(c, F.col(c).cast("string"))
    if "instanceweight" in out.columns:
        out = out.withColumn("instanceweight", F.col("instanceweight").cast("double").cast("int"))
    label = F.col("income").eqNullSafe(F.lit(POSITIVE_LABEL)).alias("label")
    return out.select(*[c for c in out.columns if c != "income"], label)


def prepare_census(spark: SparkSession, data_path: str, header_path: str,
                   checkpoint_path: str) -> DataFrame:
    """Read, type and label the survey file, write the typed table, and return
    it read back from the written checkpoint."""
    types = dict(CENSUS_COLUMNS)
    raw = read_headerless_csv(spark, data_path, header_path, types)
    type_census(raw).write.mode("overwrite").parquet(checkpoint_path)
    return spark.read.parquet(checkpoint_path)
