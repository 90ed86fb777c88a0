"""Effective-dated attribute values and dated signals of master entities.

Attribute rows come from several sources and overlap in time.  On each day the
most trusted of the valid rows gives the value: the highest confidence, then
the latest record, then the highest id.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTE = ["entity_id", "attribute_name"]
# Days before and after all others, for rows without a start or an end.
NO_START, NO_END = -(2**31), 2**31 - 1


def trust() -> Column:
    """What decides between values of one day; a missing confidence is the lowest."""
    confidence = F.when(~F.isnan("confidence_score"), F.col("confidence_score"))
    return F.struct(confidence.alias("confidence"), "created_at", "attribute_id")


def valid_on(day: Column, start: str = "effective_from", end: str = "effective_to") -> Column:
    return (F.col(start).isNull() | (F.col(start) <= day)) & (F.col(end).isNull() | (F.col(end) > day))


class Sweep:
    """Stretches of one attribute from its rows in order of their start.

    Only rows that can still win are held: each outlasts all rows that are more trusted."""

    def __init__(self):
        self.held: list[tuple] = []  # (trust, end, value), least trusted first, so last to end first
        self.day = NO_START
        self.stretches: list[list] = []  # [start, end, value]

    def advance(self, until: int) -> None:
        while self.held and self.day < until:
            _, end, value = self.held[-1]
            if end > self.day:
                stop = min(end, until)
                last = self.stretches[-1] if self.stretches else None
                if last and last[1] == self.day and last[2] == value:
                    last[1] = stop
                else:
                    self.stretches.append([self.day, stop, value])
                self.day = stop
            if end <= self.day:
                self.held.pop()
        self.day = until

    def add(self, start: int, end: int, trusted: tuple, value: str) -> None:
        self.advance(start)
        place = bisect_left(self.held, (trusted,))
        if place < len(self.held) and self.held[place][1] >= end:
            return
        first = place
        while first and self.held[first - 1][1] <= end:
            first -= 1
        self.held[first:place] = [(trusted, end, value)]


def sweep_stretches(batches):
    """Stretches of all attributes in rows sorted by attribute and start."""
    key, sweep, done = None, Sweep(), []

    def finish():
        sweep.advance(NO_END)
        done.extend((*key, *stretch) for stretch in sweep.stretches)

    def rows():
        table = list(zip(*done)) or [()] * 5
        done.clear()
        types = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(table, types)], names=[*ATTRIBUTE, "first_day", "end_day", "attribute_value"])
    for batch in batches:
        for entity, name, start, end, confidence, created, attribute, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (entity, name) != key:
                if key:
                    finish()
                key, sweep = (entity, name), Sweep()
            sweep.add(start, end, (confidence is not None, confidence or 0.0, created, attribute), value)
        yield rows()
    if key:
        finish()
        yield rows()


def attribute_timeline(attributes: DataFrame) -> DataFrame:
    """The longest unbroken stretches of days with one value, per entity and attribute.

    Of rows with the same start and end only the most trusted can win, so an attribute has at most as many rows as there
    are pairs of days, however often it is recorded.  These are sorted by start and read once, without collecting them."""
    start = F.coalesce(F.unix_date("effective_from"), F.lit(NO_START)).alias("start")
    end = F.coalesce(F.unix_date("effective_to"), F.lit(NO_END)).alias("end")
    best = (attributes.select(*ATTRIBUTE, start, end, trust().alias("trust"), "attribute_value").filter(F.col("start") < F.col("end"))
                      .groupBy(*ATTRIBUTE, "start", "end").agg(F.max(F.struct("trust", "attribute_value")).alias("best")))
    rows = best.select(*ATTRIBUTE, "start", "end", "best.trust.confidence", F.unix_micros("best.trust.created_at").alias("created"),
                       "best.trust.attribute_id", "best.attribute_value")
    found = (rows.repartition(*ATTRIBUTE).sortWithinPartitions(*ATTRIBUTE, "start")
                 .mapInArrow(sweep_stretches, "entity_id string, attribute_name string, first_day int, end_day int, attribute_value string"))
    return found.select(*ATTRIBUTE, F.date_from_unix_date(F.nullif("first_day", F.lit(NO_START))).alias("valid_from"),
                        F.date_from_unix_date(F.nullif("end_day", F.lit(NO_END))).alias("valid_to"), "attribute_value")


def attribute_history(timeline: DataFrame) -> DataFrame:
    """Each change of an attribute with the value before it, however long ago that ended."""
    order = Window.partitionBy(*ATTRIBUTE).orderBy(F.col("valid_from").asc_nulls_first())
    return timeline.select(*ATTRIBUTE, F.lag("attribute_value").over(order).alias("previous_value"), F.col("attribute_value").alias("new_value"),
                           F.col("valid_from").alias("changed_on"))


def values_on(attributes: DataFrame, **days: Column) -> DataFrame:
    """The value of every attribute on each of the named days, as one column per day; null without a valid row.

    Equal to the timeline on these days, in one aggregation."""
    best = [F.max_by("attribute_value", F.when(valid_on(day), trust())).alias(name) for name, day in days.items()]
    return attributes.groupBy(*ATTRIBUTE).agg(*best)


def attribute_drift(attributes: DataFrame, entities: DataFrame, day_a: Column, day_b: Column, thresholds: DataFrame) -> DataFrame:
    """Per tenant, entity type and attribute, how many entities lost or changed their value between two days.

    ``thresholds`` has rows (entity_type, attribute_name, threshold) in percent."""
    held = values_on(attributes, a=day_a, b=day_b).filter(F.col("a").isNotNull())
    known = entities.filter(~F.col("is_deleted")).select("entity_id", "tenant_id", "entity_type").distinct()
    counts = (held.join(known, "entity_id").groupBy("tenant_id", "entity_type", "attribute_name")
                  .agg(F.count("*").alias("held"), F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("changed")))
    score = 100 * F.col("changed") / F.col("held")
    return (counts.join(thresholds, ["entity_type", "attribute_name"], "left")
                  .select("tenant_id", "entity_type", "attribute_name", "held", "changed", score.alias("drift_score"), "threshold",
                          F.coalesce(score > F.col("threshold"), F.lit(False)).alias("exceeds")))


def signal_features(signals: DataFrame, entities: DataFrame, days: int = 30) -> DataFrame:
    """Features of the last ``days`` days for every entity and day with a signal.

    Signals are summed by day and type first, so windows see days, not signals, however busy an entity is.  A type counts on
    each day from one of its signals to the next, or until it leaves the window; the running sum of these starts and ends is the
    number of distinct types."""
    valued = F.when(~F.isnan("signal_value"), F.col("signal_value"))
    severe = F.coalesce(F.upper("severity").isin("HIGH", "CRITICAL"), F.lit(False))
    known = entities.filter(~F.col("is_deleted")).select("entity_id")
    by_type = (signals.filter(~F.col("is_deleted"))
                      .groupBy("entity_id", F.unix_date(F.to_date("signal_timestamp")).alias("day"), "signal_type")
                      .agg(F.count("*").alias("signals"), F.count_if(severe).alias("severe"), F.sum(valued).alias("value"))
                      .join(known, "entity_id", "left_semi"))
    following = F.lead("day").over(Window.partitionBy("entity_id", "signal_type").orderBy("day"))
    leaves = F.least(F.col("day") + days, following)
    events = by_type.withColumn("leaves", leaves).select(
        "entity_id", F.inline(F.array(F.struct("day", F.lit(1).alias("types"), "signals", "severe", "value"),
                                      F.struct(F.col("leaves").alias("day"), F.lit(-1).alias("types"), F.lit(0).cast("long").alias("signals"),
                                               F.lit(0).cast("long").alias("severe"), F.lit(None).cast("double").alias("value")))))
    daily = events.groupBy("entity_id", "day").agg(*(F.sum(c).alias(c) for c in ("types", "signals", "severe", "value")))
    so_far = Window.partitionBy("entity_id").orderBy("day")
    recent = so_far.rangeBetween(1 - days, 0)
    signal_day = F.when(F.col("signals") > 0, F.col("day"))
    previous = F.max(signal_day).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    return (daily.select("entity_id", "day", "signals", F.sum("signals").over(recent).alias("signals_30d"), F.sum("types").over(so_far).alias("types_30d"),
                         F.sum("severe").over(recent).alias("severe_30d"), F.sum("value").over(recent).alias("value_30d"),
                         (F.col("day") - previous).alias("days_since_previous"))
                 .filter(F.col("signals") > 0)
                 .select("entity_id", F.date_from_unix_date("day").alias("feature_day"), "signals_30d", "types_30d", "severe_30d", "value_30d", "days_since_previous"))
