"""Builders of the stored feature views, and the jobs that refresh them.

``user_stats``: per user and midnight ``T``, plays, skip rate and mean play time
over ``[T - 7 days, T)``. ``track_stats``: per track and midnight after its
first play, lifetime plays, skip rate, genre code of the most frequent genre and
a stable tempo bucket. ``track_realtime``: plays and skips per track and UTC
clock hour, stamped with the hour's end.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T

from skipwise.definitions import (
    TIMESTAMP_COL as TS,
    TRACK_REALTIME,
    TRACK_STATS,
    USER_STATS,
    ColumnMismatchError,
    FeatureView,
    Service,
    conform,
)
from skipwise.functions import measures
from skipwise.functions.encoding import encode_category, hash_bucket
from skipwise.operators import snapshots
from skipwise.sources.plays import HISTORY_END, HISTORY_START, in_range_rows, used_events
from skipwise.sources.store import TableStore

# Stored tables are partitioned by snapshot date, so one day can be replaced
# and as-of readers prune by date.
PARTITION_COL = "snapshot_date"
#: Days of plays that a row of ``user_stats`` covers.
USER_DAYS = 7


def user_stats_from_events(events: DataFrame, bounds_from: DataFrame | None = None) -> DataFrame:
    """``user_stats`` rows from deduplicated, in-range play events.

    ``bounds_from`` gives the snapshot range (default: the events); passing the
    in-range rows before deduplication keeps the range scan shuffle-free.
    """
    snaps = snapshots.trailing_snapshots(
        events.where(F.col("user_id").isNotNull()), "user_id", window_days=USER_DAYS, offset_days=USER_DAYS,
        bounds_from=None if bounds_from is None else bounds_from.where(F.col("user_id").isNotNull()),
    )
    return snaps.select(
        "user_id",
        TS,
        measures.skip_rate().alias("user_skip_rate_7d"),
        F.col("plays").alias("user_plays_7d"),
        measures.mean_play_ms().alias("user_avg_play_ms"),
    )


def track_stats_from_events(
    events: DataFrame, genre_codes: DataFrame, bounds_from: DataFrame | None = None
) -> DataFrame:
    """``track_stats`` rows from deduplicated, in-range play events."""
    snaps = snapshots.lifetime_snapshots(
        events.where(F.col("track_id").isNotNull()), "track_id", "genre", offset_days=1,
        bounds_from=None if bounds_from is None else bounds_from.where(F.col("track_id").isNotNull()),
    )
    coded = encode_category(snaps, "genre", genre_codes, out="genre")
    return coded.select(
        "track_id",
        TS,
        F.col("plays").alias("track_lifetime_plays"),
        measures.skip_rate().alias("track_lifetime_skip_rate"),
        "genre",
        hash_bucket("track_id").alias("tempo"),
    )


def track_realtime_from_events(events: DataFrame) -> DataFrame:
    """``track_realtime`` history rows from deduplicated, in-range play events."""
    counts = snapshots.tumbling_hour_counts(events.where(F.col("track_id").isNotNull()), "track_id")
    return counts.select(
        "track_id",
        TS,
        F.col("plays").alias("track_plays_last_1h"),
        F.col("skips").alias("track_skips_last_1h"),
    )


def build_user_stats(
    plays: DataFrame, start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> DataFrame:
    return user_stats_from_events(
        used_events(plays, ["user_id"], ["skipped", "played_ms"], start, end),
        in_range_rows(plays, ["user_id"], start, end),
    )


def build_track_stats(
    plays: DataFrame,
    genre_codes: DataFrame,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    return track_stats_from_events(
        used_events(plays, ["track_id"], ["skipped", "genre"], start, end),
        genre_codes,
        in_range_rows(plays, ["track_id"], start, end),
    )


def build_track_realtime(
    plays: DataFrame, start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> DataFrame:
    return track_realtime_from_events(used_events(plays, ["track_id"], ["skipped"], start, end))


SHARED_COLUMNS = ["user_id", "track_id", "genre", "skipped", "played_ms"]


def shared_events(
    plays: DataFrame, start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> DataFrame:
    """Deduplicated in-range plays with every column the three views and the labels use.

    Jobs that build several of them persist this once, so the plays are
    scanned and deduplicated once instead of once per view.
    """
    return used_events(plays, [], SHARED_COLUMNS, start, end)


def views_from_events(
    events: DataFrame,
    genre_codes: DataFrame,
    bounds_from: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The three stored views from :func:`shared_events`.

    The snapshot range comes from ``bounds_from`` (default: the events
    themselves, which is free when they are persisted).
    """
    return {
        USER_STATS.name: user_stats_from_events(events, bounds_from),
        TRACK_STATS.name: track_stats_from_events(events, genre_codes, bounds_from),
        TRACK_REALTIME.name: track_realtime_from_events(events),
    }


def build_views(
    plays: DataFrame,
    genre_codes: DataFrame,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> dict[str, DataFrame]:
    """All three stored views, lazily.

    Each view deduplicates the plays for itself; use :func:`shared_events`
    with :func:`views_from_events` to share one deduplication instead.
    """
    return views_from_events(
        shared_events(plays, start, end), genre_codes, in_range_rows(plays, [], start, end)
    )


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COL, F.to_date(TS))


def publish_view(store: TableStore, view: FeatureView, rows: DataFrame) -> DataFrame:
    """Check ``rows`` against the view, replace the stored table, return what readers see."""
    checked = conform(rows, view)
    path = store.publish(_with_partition(checked), view.name, partition_by=[PARTITION_COL])
    return read_view(store.spark.read.schema(stored_schema(view)).parquet(path), view)


def stored_schema(view: FeatureView) -> T.StructType:
    """Schema of the stored table, which Spark can't infer while the table is empty."""
    return T.StructType([*view.schema.fields, T.StructField(PARTITION_COL, T.DateType())])


def read_view(stored: DataFrame, view: FeatureView) -> DataFrame:
    return stored.select(*view.columns)


def read_stored_view(store: TableStore, view: FeatureView) -> DataFrame:
    return read_view(store.read(view.name, stored_schema(view)), view)


def replace_snapshot(store: TableStore, view: FeatureView, rows: DataFrame, day: date) -> DataFrame:
    """Replace only snapshot ``day`` of a stored daily view; other days stay untouched."""
    checked = conform(rows, view).where(F.to_date(TS) == F.lit(day))
    store.replace_partition(_with_partition(checked), view.name, PARTITION_COL, day.isoformat())
    return read_stored_view(store, view).where(F.to_date(TS) == F.lit(day))


def replace_rows(store: TableStore, view: FeatureView, rows: DataFrame) -> None:
    """Store ``rows`` in place of those with the same key and time, or beside them; all others stay.

    Only the days that ``rows`` touch are rewritten. ``rows`` must be a written
    table: it is read more than once.
    """
    new = _with_partition(conform(rows, view))
    if store.exists(view.name):
        same_days = store.read(view.name, stored_schema(view)).join(
            new.select(PARTITION_COL).distinct(), PARTITION_COL, "left_semi")
        new = same_days.join(new, [view.entity_key, TS], "left_anti").unionByName(new)
    store.replace_partitions(new, view.name, PARTITION_COL)


def user_stats_at(plays: DataFrame, day: date, start: datetime = HISTORY_START,
                  end: datetime = HISTORY_END) -> DataFrame:
    """``user_stats`` rows for the single snapshot at ``day`` 00:00 UTC.

    Reads only the events of the seven days before ``day`` plus the global
    bounds of the history (a min and max over the scan), not the full history.
    """
    events = used_events(plays, ["user_id"], ["skipped", "played_ms"], start, end)
    t = datetime(day.year, day.month, day.day, tzinfo=start.tzinfo)
    lo = F.date_add(F.min(F.to_date(TS)), 7)
    hi = F.max(F.to_date(TS))
    bounds = plays.where(
        (F.col(TS) >= F.lit(start)) & (F.col(TS) < F.lit(end)) & F.col("user_id").isNotNull()
    )
    in_spine = bounds.select((F.lit(day) >= lo) & (F.lit(day) <= hi)).scalar()
    window = events.where((F.col(TS) >= F.lit(t - timedelta(days=7))) & (F.col(TS) < F.lit(t)))
    agg = window.groupBy("user_id").agg(*measures.play_partials()).where(in_spine)
    return agg.select(
        "user_id",
        F.lit(t).alias(TS),
        measures.skip_rate().alias("user_skip_rate_7d"),
        F.col("plays").alias("user_plays_7d"),
        measures.mean_play_ms().alias("user_avg_play_ms"),
    )


def track_stats_from_totals(totals: DataFrame, genre_codes: DataFrame, day: date) -> DataFrame:
    """``track_stats`` rows for the single snapshot at ``day`` 00:00 UTC.

    ``totals`` holds the plays and skips before then per track and genre. The
    genre mode is a minimum of ``(-plays, genre)`` per track, combined map-side.
    """
    per_track = totals.groupBy("track_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("skips").alias("skips"),
        F.min(F.when(F.col("genre").isNotNull(), F.struct(-F.col("plays"), F.col("genre"))))
        .getField("genre")
        .alias("genre"),
    )
    coded = encode_category(per_track, "genre", genre_codes, out="genre")
    return coded.select(
        "track_id",
        F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc)).alias(TS),
        F.col("plays").alias("track_lifetime_plays"),
        measures.skip_rate().alias("track_lifetime_skip_rate"),
        "genre",
        hash_bucket("track_id").alias("tempo"),
    )


class MissingBuilderError(ValueError):
    """A service lists a stored view this library cannot build."""


def backfill(
    store: TableStore,
    service: Service,
    plays: DataFrame,
    genre_codes: DataFrame,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> list[tuple[str, int]]:
    """Build, check and write every stored view a service needs.

    Fails before any write when a stored view has no builder. Each view's
    columns are checked against the service's definition. The deduplicated
    input is persisted once and shared by the three views; each view is written
    as a new version, so views succeed or fail independently and a failed view
    leaves its previous table readable. Returns ``(view, rows written)``.
    """
    stored = service.stored_views
    missing = [v.name for v in stored if v.name not in (USER_STATS.name, TRACK_STATS.name, TRACK_REALTIME.name)]
    if missing:
        raise MissingBuilderError(f"no builder for stored views {missing}")
    events = shared_events(plays, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    builders = {
        USER_STATS.name: lambda: user_stats_from_events(events),
        TRACK_STATS.name: lambda: track_stats_from_events(events, genre_codes),
        TRACK_REALTIME.name: lambda: track_realtime_from_events(events),
    }
    results: list[tuple[str, int]] = []
    failures: list[str] = []
    try:
        checked = {}
        for view in stored:
            try:
                checked[view.name] = conform(builders[view.name](), view)
            except ColumnMismatchError as exc:
                failures.append(str(exc))
        for view in stored:
            if view.name not in checked:
                continue
            try:
                path = store.publish(
                    _with_partition(checked[view.name]), view.name, partition_by=[PARTITION_COL]
                )
                results.append((view.name, store.spark.read.schema(stored_schema(view)).parquet(path).count()))
            except Exception as exc:  # one view's failure must not stop the others
                failures.append(f"view {view.name}: {exc}")
    finally:
        events.unpersist()
    if failures:
        raise RuntimeError("backfill failed for: " + "; ".join(failures))
    return results
