"""Near-duplicate documents by min-max hashing."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import mixed, shingle_set
from quarry.llm.storage import written

# Each permutation gives two signature values, its minimum and its maximum.
# With 40 bands of 5 values a pair at similarity 0.75 shares no band with
# probability 2e-5, a pair at 0.85 with 2e-10.
PERMUTATIONS = 100
BAND_VALUES = 5
# Shingles hashed at once, which bounds the memory of very long texts.
_CHUNK = 4096

_SETS = "row_id long, n_shingles long, set_key binary, bands array<long>"


def min_max_signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingle hashes under each permutation."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for start in range(0, len(shingles), _CHUNK):
        hashed = factors[:, None] * shingles[None, start:start + _CHUNK]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.column_stack([low, high]).ravel()


def _factors() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bands(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(-1, BAND_VALUES)
    keys = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = mixed(keys ^ rows[:, k])
    return keys.view(np.int64)


def _lists(arrays: list[np.ndarray | None]) -> pa.Array:
    offsets = np.cumsum([0] + [0 if a is None else len(a) for a in arrays])
    flat = np.concatenate([a for a in arrays if a is not None] or [np.empty(0, np.int64)])
    return pa.LargeListArray.from_arrays(offsets, pa.array(flat)).cast(pa.list_(pa.int64()))


def _signed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = _factors()
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if len(shingles):
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(_bands(min_max_signature(shingles, factors)))
            else:
                keys.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(bands)],
            ["row_id", "n_shingles", "set_key", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets)], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("left_set", "right_set"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set")), "b")
            .select("a", "b", shared.alias("shared"),
                    (F.size("left_set") + F.size("right_set")).alias("both"))
            .where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("both") - F.col("shared")))
            .select("a", "b"))


def _links_between_groups(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that belong to different groups.

    ``grouped`` has ``bucket, id, component``, ``sets`` has ``id, bands,
    shingles``.  Members of a bucket's largest group are not compared with each
    other, and two documents only in the first bucket they share.  The join
    itself confirms a pair on full sets, so no other pair leaves it.
    """
    shares = grouped.groupBy("bucket", "component").agg(F.count("*").alias("members"))
    divided = (shares.groupBy("bucket").agg(F.max(F.struct("members", "component")).alias("largest"),
                                            F.count("*").alias("groups"))
               .where("groups > 1").select("bucket", F.col("largest.component").alias("largest")))
    everyone = written(grouped.join(divided, "bucket").join(sets, "id"), "divided-buckets")
    others = everyone.where("component <> largest").select(
        *[F.col(c).alias(f"other_{c}") for c in ("bucket", "id", "component", "bands", "shingles")])
    n, other_n = F.size("shingles"), F.size("other_shingles")
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    linked = everyone.join(
        others, (F.col("bucket") == F.col("other_bucket"))
        & (F.col("component") != F.col("other_component"))
        & ((F.col("component") == F.col("largest")) | (F.col("id") < F.col("other_id")))
        & (F.lit(100) * F.least(n, other_n) >= F.lit(percent) * F.greatest(n, other_n))
        & (F.array_min(F.array_intersect("bands", "other_bands")) == F.col("bucket"))
        & (F.lit(100 + percent) * shared >= F.lit(percent) * (n + other_n)))
    return linked.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar.

    Two documents are linked if their shared shingles are at least ``percent``
    of their joint shingles.  Returns one row per input row: ``id_column``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether the row's id is that id).

    Null and empty texts have no shingles and link with nothing.  Rows without
    an id link with nothing, get a null component and stay.  Rows that repeat
    an id are one document.  Other columns of ``docs`` are ignored.

    Equal sets are merged first.  In each band bucket every member is then
    compared with one hub, the member that sits in the fullest buckets, so a
    group of near copies costs one comparison per copy and bucket.  Members of
    one bucket that still belong to different groups are compared directly.
    Every link is confirmed on full sets.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("row_id"), F.col(text_column).alias("text"))
    signed = written(rows.mapInArrow(_signed_sets, _SETS), "signed-sets")
    distinct = written(
        signed.where("row_id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min("row_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands")), "distinct-sets")

    banded = distinct.select("id", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = written(banded.join(crowded, "bucket"), "buckets")
    sets = written(
        rows.join(members.select(F.col("id").alias("row_id")).distinct(), "row_id", "left_semi")
        .mapInArrow(_full_sets, "id long, shingles array<long>"), "full-sets")

    fullest = members.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = (members.join(fullest, "id").groupBy("bucket")
            .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("hub"))
            .select("bucket", (-F.col("hub.minus_id")).alias("hub")))
    to_hubs = (members.join(hubs, "bucket").where("id <> hub")
               .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    links = written(_confirmed(to_hubs, sets, percent), "hub-links")

    grouped = (members.join(connected_components(links), "id", "left")
               .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    links = links.unionByName(_links_between_groups(
        grouped, sets.join(distinct.select("id", "bands"), "id"), percent))

    components = distinct.select("set_key", "id").join(connected_components(links), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    found = signed.select("row_id", "n_shingles", "set_key").join(components, "set_key", "left")
    component = F.when(F.col("row_id").isNotNull(), F.coalesce("component_id", "row_id"))
    return found.select(F.col("row_id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("row_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            percent: int = 75) -> DataFrame:
    """One document of each group, with all its columns.  Of rows that repeat
    an id one stays; all rows without an id stay."""
    groups = near_duplicate_groups(docs, id_column, text_column, percent)
    kept = groups.where("kept").select(id_column).distinct()
    return docs.join(kept, id_column, "left_semi").dropDuplicates([id_column]).unionByName(
        docs.where(F.col(id_column).isNull()))
