"""Ordered numbering and previous-row lookups that stay balanced on hot groups.

A window partitioned by the group key sends a whole group to one task; a
group holding a third of the rows (one walk-in customer, one busy audited
entity) would then run alone.  Here a group is cut by the day of its rows.
Each day is numbered apart, and a small summary per day (row count and last
row) supplies the offsets and the previous row across days.  The day is a
value of the row itself, so the cut is the same whenever it is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def sequence_within_groups(df: DataFrame, keys: list[str], order: list[str],
                           carry: list[str] | None = None) -> DataFrame:
    """Add ``seq`` (1-based position in the group by ``order``) and, for every
    column in ``carry``, ``prev_<col>`` (its value on the previous row of the
    group, null on the first).  ``order`` must make the order total; groups are
    cut by day if its first column is a date or a timestamp."""
    carry = carry or []
    timed = isinstance(df.schema[order[0]].dataType, (DateType, TimestampType, TimestampNTZType))
    d = df.withColumn("__slice", F.to_date(order[0]) if timed else F.lit(None).cast("date"))
    w = Window.partitionBy("__slice", *keys).orderBy(*order)
    d = d.withColumn("__local", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(f"__lag_{c}", F.lag(c).over(w))
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])) if carry \
        else F.lit(None)
    slices = d.groupBy("__slice", *keys).agg(F.count(F.lit(1)).alias("__n"), last.alias("__last"))
    ws = Window.partitionBy(*keys).orderBy("__slice")
    slices = (slices
              .withColumn("__offset", F.coalesce(F.sum("__n").over(
                  ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("__carry", F.lag("__last").over(ws))
              .drop("__n", "__last"))
    j = null_safe_join(d, slices, ["__slice", *keys])
    out = j.withColumn("seq", (F.col("__local") + F.col("__offset")).cast("long"))
    for c in carry:
        prev: Column = F.when(F.col("__local") == 1, F.col("__carry")[c]).otherwise(F.col(f"__lag_{c}"))
        out = out.withColumn(f"prev_{c}", prev)
    return out.drop("__slice", "__local", "__offset", "__carry", *[f"__lag_{c}" for c in carry])


def group_sizes(df: DataFrame, keys: list[str], name: str = "group_size") -> DataFrame:
    """Attach the group's row count (an aggregate combined map-side, joined back)."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return null_safe_join(df, sizes, keys)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join where null keys match each other (groups may have null keys)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])
