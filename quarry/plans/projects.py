"""Nested project documents: normalising theme arrays, repairing blank theme
names from other rows with the same code, and top-k counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECT_SCHEMA = "id bigint, country string, themes array<struct<code: string, name: string>>"


def read_projects(spark, path: str) -> DataFrame:
    """Project documents (JSON lines) with the nested theme array."""
    return spark.read.schema(PROJECT_SCHEMA).json(path)


def normalize_themes(projects: DataFrame) -> DataFrame:
    """One row per (project, theme element), carrying the parent fields."""
    return projects.select("id", "country", F.posexplode("themes").alias("position", "__t")) \
        .select("id", "country", F.col("position").cast("int"), F.col("__t.code").alias("code"),
                F.col("__t.name").alias("name"))


def repair_names(themes: DataFrame) -> DataFrame:
    """Every row's name becomes its code's last non-blank name in (id,
    position) order; a code without such a name gets null.

    The donor per code is a ``max_by`` aggregate (partial on the map side), so
    a very common code costs one row per task before the shuffle.
    """
    donors = themes.filter(F.col("name").isNotNull() & (F.trim(F.col("name")) != "")) \
        .groupBy("code").agg(F.max_by("name", F.struct("id", "position")).alias("__donor"))
    out = themes.join(donors, themes["code"].eqNullSafe(donors["code"]), "left").drop(donors["code"])
    return out.select("id", "position", "code", F.col("__donor").alias("name"))


def top_values(df: DataFrame, col: str, k: int, list_name: str) -> DataFrame:
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return top.select(F.lit(list_name).alias("list"), F.row_number().over(w).cast("int").alias("rank"),
                      "value", "n")


def top_k_groups(projects: DataFrame, k: int = 10) -> DataFrame:
    """Top countries by projects and top theme names before and after repair."""
    themes = normalize_themes(projects)
    return top_values(projects, "country", k, "country") \
        .unionByName(top_values(themes, "name", k, "theme_raw")) \
        .unionByName(top_values(repair_names(themes), "name", k, "theme_repaired"))
