"""Point-in-time (as-of) joins with a time to live.

For each left row at time ``t`` the operator picks the view row with the same
key and the greatest ``s`` such that ``t - ttl <= s <= t`` (both ends
inclusive), copying its features whole (a null feature is never filled from an
older row). Left rows with no such row, or a null key, keep nulls. Left rows
are never dropped or duplicated.

Spark has no as-of join, and a range join plans as a nested loop. Here the views
that share a key form one timeline per key: each view row starts an interval that
ends before the key's next row and holds the latest row of every view. The
intervals are disjoint, so the timeline is expanded onto fixed time *cells* and
joined to the left side once, with an equi-join on ``(key, cell)`` plus the interval
check. Spark broadcasts the expanded timeline when it is small and otherwise
sort-merge joins; a hot key's left rows are spread over its cells, and adaptive
skew handling splits what remains.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

TS = "event_timestamp"


def _micros(td: timedelta) -> int:
    return int(td.total_seconds() * 1_000_000)


@dataclass(frozen=True)
class AsOfSide:
    """One view to attach: its rows, key column, features, TTL and match column."""

    rows: DataFrame
    key: str
    features: tuple[str, ...]
    ttl: timedelta
    matched_as: str | None = None  # optional output column holding the matched row's time


def timeline(sides: list[AsOfSide], cell: timedelta) -> DataFrame:
    """Rows (__key, __s, __end, __cell, __v0, __v1, ...) for every cell an interval touches.

    ``__v<i>`` is the latest row of side i at ``__s``, whose features may have
    outlived their TTL; the interval ends when those of all sides have. The
    window is partitioned by key; a view holds one row per key and period, so no
    task sees raw events.
    """
    rows = None
    for i, side in enumerate(sides):
        start = F.unix_micros(TS)
        own = side.rows.where(F.col(side.key).isNotNull() & F.col(TS).isNotNull()).select(
            F.col(side.key).alias("__key"), start.alias("__s"),
            F.struct(start.alias("s"), *side.features).alias(f"__v{i}"),
        )
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    # The frame takes in rows of an equal time; all but one of those get an empty interval.
    ordered = Window.partitionBy("__key").orderBy("__s")
    latest = rows.select(
        "__key", "__s", F.lead("__s").over(ordered).alias("__next"),
        *[F.last(f"__v{i}", ignorenulls=True).over(ordered).alias(f"__v{i}") for i in range(len(sides))],
    )
    expiries = [F.col(f"__v{i}.s") + _micros(side.ttl) for i, side in enumerate(sides)]
    end = F.least(F.col("__next") - 1, F.greatest(*expiries) if len(expiries) > 1 else expiries[0])
    cell_us = _micros(cell)
    return (
        latest.withColumn("__end", end).drop("__next").where(F.col("__end") >= F.col("__s"))
        .withColumn("__cell", F.explode(F.sequence(F.floor(F.col("__s") / cell_us), F.floor(F.col("__end") / cell_us))))
    )


def asof_join(
    left: DataFrame,
    sides: list[AsOfSide],
    ts_col: str,
    cell: timedelta,
    key_col: str | None = None,
) -> DataFrame:
    """Attach the features of every side that shares one key to ``left``, in a single join.

    ``key_col`` names the left key column (default: the sides' key).
    """
    if not sides:
        return left
    t_us = F.unix_micros(ts_col)
    known = timeline(sides, cell)
    rows = left.withColumn("__t_us", t_us).withColumn("__t_cell", F.floor(F.col("__t_us") / _micros(cell)))
    joined = rows.join(
        known,
        (rows[key_col or sides[0].key] == known["__key"])
        & (rows["__t_cell"] == known["__cell"])
        & rows["__t_us"].between(known["__s"], known["__end"]),
        "left",
    )
    picked = []
    for i, side in enumerate(sides):
        fresh = F.col("__t_us") <= F.col(f"__v{i}.s") + _micros(side.ttl)
        picked += [F.when(fresh, F.col(f"__v{i}")[c]).alias(c) for c in side.features]
        if side.matched_as:
            picked.append(F.when(fresh, F.timestamp_micros(f"__v{i}.s")).alias(side.matched_as))
    return joined.select(*left.columns, *picked)
