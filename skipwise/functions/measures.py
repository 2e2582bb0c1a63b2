"""Play measures as partial, merge and finish expressions.

The same partials feed daily, hourly, lifetime and sliding-window features, so
Spark combines them map-side and a hot key never funnels raw rows into one task.
A null ``skipped`` counts as not skipped but stays in the play count; the mean
play time ignores null ``played_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def play_partials(skipped: str = "skipped", played_ms: str | None = "played_ms") -> list[Column]:
    """Aggregate expressions over raw events: plays, skips and play-time sums."""
    cols = [
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col(skipped)).alias("skips"),
    ]
    if played_ms is not None:
        cols += [
            F.sum(F.col(played_ms).cast("bigint")).alias("ms_sum"),
            F.count(played_ms).alias("ms_n"),
        ]
    return cols


def merge_partials(with_play_time: bool = True) -> list[Column]:
    """Aggregate expressions that combine partials into larger partials."""
    names = ["plays", "skips"] + (["ms_sum", "ms_n"] if with_play_time else [])
    return [F.sum(n).alias(n) for n in names]


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Exact ratio of two counts as a double; null when the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def skip_rate(plays: str = "plays", skips: str = "skips") -> Column:
    """Share of plays skipped, rounded to float."""
    return ratio(skips, plays).cast("float")


def mean_play_ms(total: str = "ms_sum", n: str = "ms_n") -> Column:
    """Mean of the non-null play times, rounded to float."""
    return ratio(total, n).cast("float")
