"""Ranks within groups of any size.

A window over a group sorts the group in one task, which fails once a group
holds a third of a large table.  Here every row names its slice of the group by
its own values, so slices are the same in every run and after every retry;
slices are ranked apart, and counts of the earlier slices are added.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 5_000


def even_slices(df: DataFrame, *keys: str) -> Column:
    """A slice number by hash of ``keys``, for slices of about SLICE_ROWS rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(max(1, math.ceil(df.count() / SLICE_ROWS))))


def rank_in_groups(df: DataFrame, group: str, slices: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within ``group``, ordered by ``slices`` and then by ``order``.

    A null group is a group.  Rows that are equal in all of these columns take their ranks in any order."""
    place = F.struct(F.col(group).isNull(), F.col(group), *slices)
    keyed = df.withColumn(f"{name}_slice", place)
    earlier = Window.partitionBy(f"{name}_slice.{group}").orderBy(f"{name}_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = (keyed.groupBy(f"{name}_slice").count()
                   .select(f"{name}_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(f"{name}_before")))
    within = Window.partitionBy(f"{name}_slice").orderBy(*order)
    return (keyed.join(counts, f"{name}_slice")
                 .withColumn(name, F.col(f"{name}_before") + F.row_number().over(within) - 1)
                 .drop(f"{name}_slice", f"{name}_before"))
