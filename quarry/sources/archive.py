"""Column-to-row JSON archives, one object ``{column: {row_number: value}}``
for each value of a key.

An object is written as text with one entry per line, sorted by column and row,
so no task holds an object in memory and a large one spreads over many tasks.
Each key has a folder of its own, with a folder per column below it: the files
in the order of their paths are the object's JSON text, and one key can be read
back alone.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ranking import row_numbers

# Column folders are numbered from here, so that their names sort like numbers.
_FIRST_COLUMN = 1000
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _folder(key: Column) -> Column:
    """A folder name that tells null from empty text."""
    return F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit("null"))


def write_column_archive(df: DataFrame, path: str, key_col: str, order_cols: Sequence,
                         row_col: str = "row_number") -> None:
    """Write ``df`` to a new folder; rows are numbered from 0 by ``order_cols``."""
    names = df.columns
    numbered = row_numbers(df, order_cols, row_col).withColumn("object", _folder(F.col(key_col)))
    objects = numbered.groupBy("object").agg(F.min(row_col).alias("first"))

    def value(name: str) -> Column:
        text = F.to_json(F.struct(F.col(name).alias("v")), JSON_OPTIONS)
        return F.substr(text, F.lit(6), F.length(text) - 6)

    entries = numbered.select("object", F.col(row_col).alias("row"), F.posexplode(
        F.array(*[value(name) for name in names])).alias("position", "entry"))
    comma = F.when(F.col("row") == F.col("first"), "").otherwise(",")
    lines = entries.join(objects, "object").select(
        "object", "position", "row", F.concat(comma, F.lit('"'), "row", F.lit('":'), "entry").alias("value"))
    frame = [F.struct(F.lit(k).alias("position"), F.lit(-1).cast("long").alias("row"),
                      F.lit(("},\"" if k else "{\"") + name + "\":{").alias("value")) for k, name in enumerate(names)]
    frame.append(F.struct(F.lit(len(names) - 1).alias("position"), F.lit(2**63 - 1).alias("row"),
                          F.lit("}}").alias("value")))
    # The writer keeps this order because it starts with the folder columns.
    order = ["object", "column", "row"]
    (lines.unionByName(objects.select("object", F.inline(F.array(*frame))))
     .select("value", "object", (F.col("position") + _FIRST_COLUMN).alias("column"), "row")
     .repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
     .write.partitionBy("object", "column").text(path))


def read_column_archive(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence | None = None,
                        row_col: str = "row_number") -> DataFrame:
    """Rows of an archive, typed by ``schema`` (the archived columns); only
    those of some ``keys`` if given, without reading the others."""
    lines = spark.read.schema("value string, object string, column int").text(path)
    if keys is not None:
        lines = lines.where(F.col("object").isin(["null" if key is None else f"={key}" for key in keys]))
    entry = r'^,?"([0-9]+)":(.*)$'
    cells = lines.where(F.col("value").rlike(entry)).select(
        F.regexp_extract("value", entry, 1).cast("long").alias(row_col), (F.col("column") - _FIRST_COLUMN).alias("position"),
        F.regexp_extract("value", entry, 2).alias("cell"))
    rows = cells.groupBy(row_col).agg(*[
        F.max(F.when(F.col("position") == k, F.col("cell"))).alias(f"c{k}") for k in range(len(schema.fields))])
    return rows.select(row_col, *[
        F.from_json(F.concat(F.lit('{"v":'), f"c{k}", F.lit("}")), T.StructType([T.StructField("v", f.dataType)]),
                    JSON_OPTIONS)["v"].alias(f.name) for k, f in enumerate(schema.fields)])
