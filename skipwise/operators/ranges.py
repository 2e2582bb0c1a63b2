"""Exact trailing-interval counts at arbitrary times (not on a grid)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F


def trailing_counts_at(
    points: DataFrame,
    events: DataFrame,
    key: str,
    length: timedelta,
    ts: str = "event_timestamp",
    flag: str = "skipped",
) -> DataFrame:
    """For each point ``(key, t)``: events of the key in ``[t - length, t)`` and
    how many of them have ``flag`` true. Empty intervals give 0.

    Points and events are unioned and ordered by time inside partitions of
    ``(key, cell)``, where a cell is ``length`` wide. Each event is copied into
    its own cell and the next, so every interval a point needs lies in the
    point's cell, and a hot key is spread over its cells instead of one task.
    A count is the difference of two running totals, so the work is linear in
    the events of a cell however many share it.
    Returns the point rows with ``plays`` and ``skips`` added.
    """
    cell_us = int(length.total_seconds() * 1_000_000)
    point_cols = points.columns
    p = points.select(
        F.struct(*point_cols).alias("__point"),
        F.col(key).alias("__key"),
        F.unix_micros(ts).alias("__t"),
        F.lit(0).alias("__play"),
        F.lit(0).alias("__skip"),
    )
    e = events.select(
        F.lit(None).cast(p.schema["__point"].dataType).alias("__point"),
        F.col(key).alias("__key"),
        F.unix_micros(ts).alias("__t"),
        F.lit(1).alias("__play"),
        F.when(F.col(flag), 1).otherwise(0).alias("__skip"),
    )
    p = p.withColumn("__cell", F.floor(F.col("__t") / cell_us))
    e = e.withColumn("__cell", F.explode(F.array(F.floor(F.col("__t") / cell_us), F.floor(F.col("__t") / cell_us) + 1)))
    in_order = Window.partitionBy("__key", "__cell").orderBy("__t")
    before = in_order.rangeBetween(Window.unboundedPreceding, -1)
    too_old = in_order.rangeBetween(Window.unboundedPreceding, -cell_us - 1)

    def within(column: str):
        return F.coalesce(F.sum(column).over(before), F.lit(0)) - F.coalesce(F.sum(column).over(too_old), F.lit(0))

    both = p.unionByName(e)
    counted = both.select(
        "__point",
        within("__play").alias("plays"),
        within("__skip").alias("skips"),
    ).where(F.col("__point").isNotNull())
    return counted.select(
        "__point.*",
        F.col("plays").cast("bigint").alias("plays"),
        F.col("skips").cast("bigint").alias("skips"),
    )
