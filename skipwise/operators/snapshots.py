"""Snapshot aggregations over event tables.

Every output row's ``event_timestamp`` is the *exclusive* end of the interval it
summarises, so an event never contributes to a feature stamped at its own time.
All operators first reduce raw events to small per-key partials (per day, hour
or minute) with map-side combining, then derive snapshots from the partials.
A hot key therefore costs one partial row per period, not one task full of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skipwise.functions import measures
from skipwise.functions.time import day_of, hour_end, midnight, minute_floor

TS = "event_timestamp"


def daily_partials(
    events: DataFrame, key: str, extra_keys: list[str] | None = None, with_play_time: bool = True
) -> DataFrame:
    """Per key and UTC day: plays, skips and play-time sums."""
    keys = [key, *(extra_keys or [])]
    return events.groupBy(*keys, day_of(TS).alias("day")).agg(
        *measures.play_partials(played_ms="played_ms" if with_play_time else None)
    )


def snapshot_bounds(rows: DataFrame, offset_days: int) -> tuple[Column, Column]:
    """First and last snapshot dates: ``date(min ts) + offset`` and ``date(max ts)``.

    The bounds are global, not per key. They come from one scalar subquery (a
    map-side min and max over ``rows``, which may keep repeats), so no row is
    joined against a bounds table.
    """
    bounds = rows.select(
        F.struct(
            F.date_add(F.min(day_of(TS)), offset_days).alias("first"),
            F.max(day_of(TS)).alias("last"),
        )
    ).scalar()
    return bounds.getField("first"), bounds.getField("last")


def snapshot_spine(events: DataFrame, offset_days: int) -> DataFrame:
    """Every UTC midnight from ``date(min ts) + offset`` to ``date(max ts)``, inclusive."""
    bounds = events.agg(
        F.date_add(F.min(day_of(TS)), offset_days).alias("lo"), F.max(day_of(TS)).alias("hi")
    )
    days = bounds.where(F.col("lo") <= F.col("hi")).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.select(midnight("day").alias(TS))


def _expand_days(lo: Column, hi: Column) -> Column:
    """Dates from ``lo`` to ``hi``; empty when ``lo > hi``."""
    return F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>")))


def trailing_snapshots(
    events: DataFrame,
    key: str,
    window_days: int = 7,
    offset_days: int = 7,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Per key and midnight ``T``: measures over ``[T - window_days, T)``.

    An empty window gives no row. Each daily partial is copied to the (at most
    ``window_days``) snapshots whose window holds it, clipped to the spine, and
    the copies are summed per key and snapshot. ``bounds_from`` (default
    ``events``) supplies the spine bounds; it may be the rows before
    deduplication.
    """
    partials = daily_partials(events, key)
    first, last = snapshot_bounds(bounds_from if bounds_from is not None else events, offset_days)
    lo = F.greatest(F.date_add("day", 1), first)
    hi = F.least(F.date_add("day", window_days), last)
    spread = partials.select(key, _expand_days(lo, hi).alias("snap"), "plays", "skips", "ms_sum", "ms_n")
    return spread.groupBy(key, "snap").agg(*measures.merge_partials()).select(
        key,
        midnight("snap").alias(TS),
        "plays",
        "skips",
        "ms_sum",
        "ms_n",
    )


def lifetime_snapshots(
    events: DataFrame,
    key: str,
    category: str,
    offset_days: int = 1,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Per key and midnight ``T`` after the key's first event: totals before ``T``
    and the most frequent non-null ``category`` before ``T`` (ties to the
    smallest value in binary order).

    Idle days get a row carrying the last totals forward. Work happens on
    per (key, day, category) partials: running sums give each category's count,
    and because those counts only grow, a running minimum of
    ``(-count, category)`` is the mode at every day.
    """
    parts = events.groupBy(key, day_of(TS).alias("day"), F.col(category).alias("cat")).agg(
        *measures.play_partials(played_ms=None)
    )
    first, last = snapshot_bounds(bounds_from if bounds_from is not None else events, offset_days)
    by_cat = Window.partitionBy(key, "cat").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    by_key = Window.partitionBy(key).orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    cumulated = (
        parts.repartition(key)
        .withColumn("cat_count", F.sum("plays").over(by_cat))
        .withColumn(
            "mode_pick",
            F.min(F.when(F.col("cat").isNotNull(), F.struct(-F.col("cat_count"), F.col("cat")))).over(by_key),
        )
        .withColumn("cum_plays", F.sum("plays").over(by_key))
        .withColumn("cum_skips", F.sum("skips").over(by_key))
    )
    per_day = cumulated.groupBy(key, "day").agg(
        F.first("cum_plays").alias("plays"),
        F.first("cum_skips").alias("skips"),
        F.first("mode_pick").getField("cat").alias("mode"),
    )
    following = Window.partitionBy(key).orderBy("day")
    carried = per_day.withColumn("next_day", F.lead("day").over(following))
    lo = F.greatest(F.date_add("day", 1), first)
    hi = F.least(F.coalesce(F.col("next_day"), last), last)
    return carried.select(
        key, _expand_days(lo, hi).alias("snap"), "plays", "skips", F.col("mode").alias(category)
    ).select(key, midnight("snap").alias(TS), "plays", "skips", category)


def tumbling_hour_counts(events: DataFrame, key: str) -> DataFrame:
    """Plays and skips per key and UTC clock hour, stamped with the hour's end."""
    return events.groupBy(key, hour_end(TS).alias(TS)).agg(*measures.play_partials(played_ms=None))


def sliding_hour_counts(events: DataFrame, key: str, length_minutes: int = 60) -> DataFrame:
    """Plays and skips per key in ``[E - length, E)`` for every whole minute ``E``.

    Events are first counted per key and minute. A minute's count enters the
    window at the next minute and leaves it ``length`` minutes later, so a running
    sum over these two changes gives every window, and rows are copied only where
    a count holds for several minutes. Empty windows give no row. On whole hours
    the result equals :func:`tumbling_hour_counts`.
    """
    minutes = events.groupBy(key, minute_floor(TS).alias("minute")).agg(
        *measures.play_partials(played_ms=None)
    )
    entry = F.unix_micros("minute") / 60_000_000 + 1
    changes = minutes.select(key, F.explode(F.array(
        F.struct(entry.cast("bigint").alias("at"), "plays", "skips"),
        F.struct((entry + length_minutes).cast("bigint").alias("at"),
                 (-F.col("plays")).alias("plays"), (-F.col("skips")).alias("skips")),
    )).alias("change")).select(key, "change.*")
    # The sums take in changes of an equal minute; only the last of those has minutes to fill.
    ordered = Window.partitionBy(key).orderBy("at")
    held = changes.select(
        key, "at", F.lead("at").over(ordered).alias("until"),
        F.sum("plays").over(ordered).alias("plays"), F.sum("skips").over(ordered).alias("skips"),
    ).where("plays > 0 and at < until")
    return held.withColumn("end", F.explode(F.sequence("at", F.col("until") - 1))).select(
        key, F.timestamp_micros(F.col("end") * 60_000_000).alias(TS), "plays", "skips")
