"""Lifetime track totals, carried forward from one day to the next.

The totals of a day are stored with the state of the play table they were counted
from: how many files it had, their size, and when the newest was written. The next
run adds the days since, and plays of earlier days that came in newer files. If an
older file has changed or gone, everything is counted again.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from skipwise.definitions import TIMESTAMP_COL as TS
from skipwise.functions import measures
from skipwise.sources.plays import HISTORY_END, HISTORY_START, in_range_rows, read_plays_with_file_time, used_events
from skipwise.sources.store import TableStore

TOTALS_TABLE = "totals/track_genre"
TOTALS_SCHEMA = "track_id string, genre string, plays bigint, skips bigint"


def files_written(spark: SparkSession, path: str, until: int | None = None) -> dict:
    """Number, size and newest write time (microseconds) of a table's files, up to a write time.

    Only the files' names and attributes are read.
    """
    written = F.unix_micros("modificationTime")
    files = spark.read.format("binaryFile").load(path).select(written.alias("written"), "length")
    if until is not None:
        files = files.where(F.col("written") <= until)
    row = files.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"), F.max("written").alias("written")).first()
    return row.asDict()


def usable_totals(store: TableStore, path: str, day: date, start: datetime, end: datetime) -> str | None:
    """Folder of the newest stored totals that can be carried forward to ``day``."""
    for version in reversed(store.versions(TOTALS_TABLE)):
        folder = f"{store.table_dir(TOTALS_TABLE)}/{version}"
        known = store.props_at(folder)
        if known["source"] == _source(path, start, end) and known["day"] <= day.isoformat():
            return folder if files_written(store.spark, path, known["state"]["written"]) == known["state"] else None
    return None


def _source(path: str, start: datetime, end: datetime) -> list[str]:
    return [path, start.isoformat(), end.isoformat()]


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def uncounted_events(plays: DataFrame, counted_to: datetime, counted_files: int, until: datetime,
                     start: datetime = HISTORY_START, end: datetime = HISTORY_END) -> DataFrame:
    """Events before ``until`` that totals up to ``counted_to`` lack.

    ``counted_files`` is the write time of the newest file those totals were counted
    from. An earlier play in a newer file is new unless an older file has the same
    event, which is looked for from the earliest such play on.
    """
    def used(rows: DataFrame, since: datetime | None, to: datetime) -> DataFrame:
        return used_events(rows, ["track_id"], ["skipped", "genre"], max(start, since or start), min(end, to))

    newer = F.col("written_at") > F.timestamp_micros(F.lit(counted_files))
    recent = used(plays, counted_to, until)
    late = used(plays.where(newer), None, counted_to)
    oldest = late.agg(F.unix_micros(F.min(TS))).first()[0]
    if oldest is None:
        return recent
    older = plays.where(~newer & (F.col(TS) >= F.timestamp_micros(F.lit(oldest))) & (F.col(TS) < F.lit(counted_to)))
    return recent.unionByName(late.join(older.select("event_id"), "event_id", "left_anti"))


def totals_before(store: TableStore, path: str, day: date, start: datetime = HISTORY_START,
                  end: datetime = HISTORY_END) -> DataFrame:
    """Plays and skips per track and genre before ``day`` 00:00 UTC; the totals are stored for later runs.

    Empty when the play table at ``path`` has no used play from ``day`` on, since
    that day's snapshot is then not due.
    """
    spark, until = store.spark, _midnight(day)
    state = files_written(spark, path)
    plays = read_plays_with_file_time(spark, path).where(
        F.col("written_at") <= F.timestamp_micros(F.lit(state["written"])))
    if in_range_rows(plays, ["track_id"], max(start, until), end).isEmpty():
        return spark.createDataFrame([], TOTALS_SCHEMA)
    stored = usable_totals(store, path, day, start, end)
    if stored is None:
        events = used_events(plays, ["track_id"], ["skipped", "genre"], start, min(end, until))
    else:
        known = store.props_at(stored)
        events = uncounted_events(plays, _midnight(date.fromisoformat(known["day"])), known["state"]["written"], until, start, end)
    totals = events.groupBy("track_id", "genre").agg(*measures.play_partials(played_ms=None))
    if stored is not None:
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(stored).unionByName(totals).groupBy("track_id", "genre").agg(
            *measures.merge_partials(with_play_time=False))
    props = {"source": _source(path, start, end), "day": day.isoformat(), "state": state}
    return spark.read.schema(TOTALS_SCHEMA).parquet(store.publish(totals, TOTALS_TABLE, props=props))
