"""The daily cycle: merge archived topic events into the play history and refresh the online tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from skipwise.definitions import SKIP_V1
from skipwise.operators import online
from skipwise.plans import views
from skipwise.plans.online import MATERIALIZE_END, MATERIALIZE_START, daily_part
from skipwise.sources.messages import accepted, decode_plays
from skipwise.sources.plays import PLAY_COLUMNS
from skipwise.sources.store import TableStore

ARRIVAL = ["broker_ts", "topic_partition", "msg_offset"]


def merged_history(plays: DataFrame, messages: DataFrame) -> DataFrame:
    """Plays, and the first message of each event that the plays don't have.

    A play counts as known whether it is usable or not, so a message never replaces it.
    """
    return history_with_arrival(plays, messages).select(*PLAY_COLUMNS)


def history_with_arrival(plays: DataFrame, messages: DataFrame) -> DataFrame:
    """:func:`merged_history` with ``arrived_at``, when the message came in (null for plays)."""
    decoded = accepted(decode_plays(messages, keep=ARRIVAL), [*ARRIVAL, *PLAY_COLUMNS])
    fields = [c for c in PLAY_COLUMNS if c != "event_id"]
    first = decoded.groupBy("event_id").agg(
        F.min_by(F.struct(*fields, F.col("broker_ts").alias("arrived_at")), F.struct(*ARRIVAL)).alias("__play"))
    new = first.join(plays.select("event_id").distinct(), "event_id", "left_anti").select("event_id", "__play.*")
    return plays.select(*PLAY_COLUMNS, F.lit(None).cast("timestamp").alias("arrived_at")).unionByName(new)


def refresh_daily_tables(store: TableStore, plays: DataFrame, genre_codes: DataFrame,
                         start: datetime = MATERIALIZE_START, end: datetime = MATERIALIZE_END) -> DataFrame:
    """Rebuild the stored daily views and switch their online tables together.

    The online tables are one version with the range end, so a reader never sees
    tables of two different runs. Returns them stacked, one row per view and key.
    """
    service = daily_part(SKIP_V1)
    stored = {"user_stats": views.build_user_stats(plays, start, end),
              "track_stats": views.build_track_stats(plays, genre_codes, start, end)}
    stored = {name: views.publish_view(store, service.views[name], rows) for name, rows in stored.items()}
    tables = {name: online.materialize(rows, service.views[name], start, end) for name, rows in stored.items()}
    path = store.publish_together(tables, "online/daily", {"start": start.isoformat(), "end": end.isoformat()})
    written = {name: store.spark.read.schema(rows.schema).parquet(f"{path}/{name}") for name, rows in tables.items()}
    return online.unified_online(written, service)
