"""Mix documents of several sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often.  The expected
copies are summed up along the source, one random offset is added, and a
document is taken once for each whole number its own part of the sum crosses.
Documents stand in order of size, so the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.ranking import even_slices, rank_in_groups

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Target size of each row of ``sizes`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times the total.
    A target stops at ``most_copies`` times its source, and the rest is shared again: sources fill up in order
    of room per weight, so the level at which the others stay is found from running sums."""
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    by_room = everything.orderBy("room_per_weight", F.col("source").asc_nulls_last())
    upto = by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
                 .withColumn("room", F.col("source_size") * float(most_copies))
                 .withColumn("room_per_weight", F.col("room") / F.col("weight"))
                 .withColumn("left", F.sum("source_size").over(everything) * float(share) - F.sum("room").over(upto) + F.col("room"))
                 .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight"))
                 .withColumn("level", F.col("left") / F.col("weight_left"))
                 .withColumn("level", F.max(F.when(F.col("level") <= F.col("room_per_weight"), F.col("level"))).over(everything))
                 .select("source", "source_size",
                         F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).alias("target")))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: float = 2,
                seed: int = 0) -> DataFrame:
    """Copies of each document in the mix.

    Returns every row as ``row`` (all columns of ``docs``) with size (words; 0 for null), source_size, target and
    copies.  Empty texts are drawn like others but add nothing; equal rows are drawn one by one; an empty table
    gives an empty plan.  The same rows and seed give the same plan on every run."""
    sized = docs.select(F.struct("*").alias("row"), "source", "doc_id",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_copies).select(F.col("source").alias("of"), "source_size", "target")
    sliced = (sized.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8))
                   .withColumn("part", even_slices(docs, "doc_id")))
    ranked = rank_in_groups(sliced, "source", ["size_class", "part"], ["size", "doc_id"], "place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor((F.col("place") + 1) * rate + offset) - F.floor(F.col("place") * rate + offset)
    return (ranked.join(targets, F.col("source").eqNullSafe(F.col("of")))
                  .select("row", "size", "source_size", "target", F.least(crossed, F.ceil(rate)).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it was taken."""
    plan = mixing_plan(docs, **options).filter("copies > 0")
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
