"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.running_totals import with_running_total
from quarry.llm.storage import written
from quarry.operators.ranking import row_numbers

# How often the mix may take one document.
MAX_PASSES = 3
# Slices of one pass over the queues; only one or two of them are sorted to find the cut.
_SLICES = 20_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, column: str, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the distinct sources, by code point and null last, the weights in turn."""
    numbered = row_numbers(sources.select(column).distinct(), [F.col(column).asc_nulls_last()], "place")
    values = F.array(*[F.lit(w) for w in weights])
    return numbered.select(column, values[(F.col("place") % len(weights)).cast("int")].alias("weight"))


def source_targets(totals: DataFrame, budget: int) -> DataFrame:
    """Share ``budget`` words between sources by weight.

    ``totals`` has ``source_size`` and ``weight``.  A source can give at most
    ``MAX_PASSES`` times its size; what that leaves over goes to the other
    sources by weight, until none is above.  Adds ``target``.
    """
    most = F.col("source_size") * MAX_PASSES
    rate, last = 0.0, None
    while rate != last:
        last = rate
        full = most <= F.lit(rate) * F.col("weight")
        given, open_weight = totals.agg(
            F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if open_weight:
            rate = max(rate, (budget - (given or 0)) / open_weight)
    return totals.withColumn("target", F.least(most.cast("double"), F.lit(rate) * F.col("weight")))


def budget_cut(entries: DataFrame, budget: int, last_finish: float) -> tuple[float, int] | None:
    """Where the sorted queue reaches ``budget`` words.

    ``entries`` has ``finish, order_key, size``, a row for each time that a
    document could be taken.  Words are summed by slices of finish time; only
    the slice in which the budget is reached is sorted for its running total.
    Returns finish time and order key of the last entry taken, the one whose
    middle comes before the budget, or None if no entry has words.
    """
    sliced = entries.where("size > 0").withColumn(
        "slice", F.floor(F.col("finish") / F.lit(last_finish or 1.0) * _SLICES))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = (sliced.groupBy("slice").agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .where(F.col("before") <= budget).orderBy(F.col("slice").desc()).limit(2).collect())
    if not reached:
        return None
    # The last slice may begin with a document that is past the budget by half.
    order = Window.orderBy("finish", "order_key").rowsBetween(Window.unboundedPreceding, -1)
    last = (sliced.where(F.col("slice").isin([r["slice"] for r in reached]))
            .withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)) + reached[-1]["before"])
            .where(F.col("before") + F.col("size") / 2 <= budget)
            .orderBy(F.col("finish").desc(), F.col("order_key").desc()).first())
    return (last["finish"], last["order_key"]) if last else None


def mixing_plan(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 0) -> DataFrame:
    """Virtual finish times of every document, and how often the mix takes it.

    ``weights`` has ``source_column`` and ``weight``, one row per source.  Each
    source queues its documents in a hashed order, up to ``MAX_PASSES`` times.
    A document's virtual finish time is the number of its source's words queued
    up to its middle, divided by the source's weight.  The queues are merged by
    finish time and cut where their running total reaches the number of words
    that the sources hold together.

    Returns one row per row of ``docs``, range-sorted by first finish time:
    ``doc_id, source, order_key, size, source_size, target, first_finish,
    round_time, copies``.  Null and empty texts have size 0 and finish with
    their neighbours.  A null source is a source.  Repeated rows queue one by
    one.  Equal seeds give equal mixes.  An empty table gives an empty plan.
    """
    rows = written(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), id_column, text_column, source_column).alias("order_key"),
        word_count(F.col(text_column)).alias("size")), "document-sizes")
    budget, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    by_source = weights.select(F.col(source_column).alias("of_source"), "weight")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = written(totals.join(by_source, F.col("source").eqNullSafe(F.col("of_source")))
                     .drop("of_source"), "source-sizes")
    targets = source_targets(totals, budget).withColumnRenamed("source", "of_source")
    queued = with_running_total(rows, "size", "order_key", "before", ["source"], ["doc_id", "size"], count)
    queued = written(queued.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "order_key", "size", "source_size", "target",
        ((F.col("before") + F.col("size") / 2) / F.col("weight")).alias("first_finish"),
        (F.col("source_size") / F.col("weight")).alias("round_time")), "queued-documents")

    def finish(turn: Column | int) -> Column:
        return F.col("first_finish") + turn * F.col("round_time")

    turns = range(MAX_PASSES)
    entries = queued.select("order_key", "size", F.explode(F.array(*[finish(t) for t in turns])).alias("finish"))
    cut = budget_cut(entries, budget, totals.agg(F.max(F.col("source_size") / F.col("weight"))).first()[0])
    copies = F.lit(0)
    if cut:
        end = F.struct(F.lit(cut[0]).alias("finish"), F.lit(cut[1]).cast("long").alias("order_key"))
        copies = sum((F.struct(finish(t).alias("finish"), "order_key") <= end).cast("int") for t in turns)
    return (queued.withColumn("copies", F.when(F.col("source_size") > 0, copies).otherwise(0))
            .orderBy("first_finish", "order_key"))


def mixed_documents(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", source_column: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time that a
    document is taken, range-sorted by virtual finish time.

    Repeated rows share a key.  They queue side by side, so the cut falls
    inside at most one group of them per source; only such groups are numbered
    to tell the rows that are taken once more.
    """
    keys = written(mixing_plan(docs, weights, id_column, text_column, source_column, seed)
                   .groupBy("order_key").agg(
                       F.sum("copies").alias("taken"), F.count("*").alias("repeats"),
                       F.min("first_finish").alias("first_finish"), F.min("round_time").alias("round_time"))
                   .where("taken > 0"), "taken-documents")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(F.xxhash64(F.lit(seed), id_column, text_column, source_column).alias("order_key"),
                        row.alias("row"))
    whole = F.col("taken") % F.col("repeats") == 0
    taken = keyed.join(keys.where(whole), "order_key").withColumn("copies", F.expr("taken div repeats"))
    if not keys.where(~whole).isEmpty():
        # One key per source at most.
        cut = row_numbers(keyed.join(F.broadcast(keys.where(~whole)), "order_key"), ["order_key"], "place")
        more = (F.col("place") % F.col("repeats") < F.col("taken") % F.col("repeats")).cast("int")
        taken = taken.unionByName(cut.withColumn("copies", F.expr("taken div repeats") + more).drop("place"))
    taken = taken.where("copies > 0").withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return (taken.withColumn("finish", F.col("first_finish") + F.col("round") * F.col("round_time"))
            .orderBy("finish", "order_key").select("row.*"))


def mixed_sizes(docs: DataFrame, weights: DataFrame, **columns: str) -> DataFrame:
    """Per document, how many words the mix takes of it."""
    return mixing_plan(docs, weights, **columns).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "copies", "first_finish")
