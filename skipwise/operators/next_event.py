"""Forward as-of join: what happened next for the same keys, within a horizon."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F


def next_event(left: DataFrame, events: DataFrame, keys: list[str], left_ts: str, event_ts: str, tie: str,
               payload: list[str], horizon: timedelta, cell: timedelta = timedelta(minutes=10)) -> DataFrame:
    """``left`` with ``payload`` of the first event of equal ``keys`` in ``[left_ts, left_ts + horizon)``.

    Equal event times go to the smallest ``tie``. A null key matches nothing, and a
    row without such an event gets nulls. Rows of ``left`` are neither lost nor repeated.

    Time is cut into cells. A window finds the next event within a row's own cell;
    failing that, the first event of the next cell that has one. Only one row for each
    cell takes part in the search across cells, so a pair of keys with very many rows is
    spread over as many tasks as it has cells.
    """
    def cell_of(ts: str):
        return F.floor(F.unix_micros(ts) / int(cell.total_seconds() * 1_000_000))

    found = F.struct(F.col(event_ts).alias("__at"), F.col(tie).alias("__tie"), F.struct(*payload).alias("__payload"))
    own = F.struct(*left.columns)
    usable = events.where(F.concat(*(F.col(k).cast("string") for k in keys)).isNotNull() & F.col(event_ts).isNotNull())
    rows = left.select(*(F.col(k).alias(f"__{k}") for k in keys), cell_of(left_ts).alias("__cell"),
                       F.col(left_ts).alias("__ts"), own.alias("__left"))
    happened = usable.select(*(F.col(k).alias(f"__{k}") for k in keys), cell_of(event_ts).alias("__cell"),
                             F.col(event_ts).alias("__ts"), found.alias("__event"))
    both = rows.unionByName(happened, allowMissingColumns=True)
    at = [f"__{k}" for k in keys]
    # Latest first, so that the running last value is the next event; at equal times events come before rows.
    later = Window.partitionBy(*at, "__cell").orderBy(
        F.col("__ts").desc(), F.col("__event").isNull(), F.col("__event.__tie").desc())
    nearest = F.last("__event", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.withColumn("__next", nearest).where("__left is not null")
    across = Window.partitionBy(*at).orderBy(F.col("__cell").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cells = both.groupBy(*at, "__cell").agg(F.min("__event").alias("__first")).select(
        *at, "__cell", F.last("__first", ignorenulls=True).over(across).alias("__beyond"))
    event = F.coalesce("__next", "__beyond")
    in_time = F.unix_micros("__event.__at") < F.unix_micros("__ts") + int(horizon.total_seconds() * 1_000_000)
    return matched.join(cells, [*at, "__cell"], "left").withColumn("__event", event).select(
        "__left.*", *(F.when(in_time, F.col(f"__event.__payload.{c}")).alias(c) for c in payload))
