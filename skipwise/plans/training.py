"""Point-in-time training sets and request features.

For each label (a play with its outcome) or request at time ``t``, every stored
view of the service contributes the row with the same key and the greatest
timestamp ``s`` with ``t - ttl <= s <= t``. Views sharing a key are joined in
one pass, so the labels are shuffled once per key, never per view.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, functions as F

from skipwise.definitions import (
    SKIP_V1,
    TRACK_REALTIME,
    TIMESTAMP_COL as TS,
    TRACK_REALTIME,
    USER_STATS,
    Service,
)
from skipwise.functions.time import calendar_features, from_epoch_seconds
from skipwise.operators.asof import AsOfSide, asof_join
from skipwise.operators.ranges import trailing_counts_at

# Cell width of the as-of joins, per entity key: one day fits the daily views
# (a label meets at most two candidate rows) and keeps the hourly view's copies few.
KEY_CELLS = {"user_id": timedelta(days=1), "track_id": timedelta(days=1)}

REQUEST_COLUMNS = ["request_id", "user_id", "track_id", "request_ts_epoch"]
LABEL_COLUMNS = ["event_id", "user_id", "track_id", "event_timestamp", "label", "request_ts_epoch"]


def matched_column(view_name: str) -> str:
    return f"{view_name}__matched_ts"


def retrieve(
    left: DataFrame,
    view_rows: dict[str, DataFrame],
    ts_col: str,
    service: Service = SKIP_V1,
    keep_matches: bool = False,
) -> DataFrame:
    """Attach every stored view's features as of ``ts_col``, grouped by key.

    With ``keep_matches`` each view adds ``<view>__matched_ts``, the time of the
    row it matched (null when none), for freshness reports.
    """
    by_key: dict[str, list[AsOfSide]] = {}
    for view in service.stored_views:
        side = AsOfSide(
            view_rows[view.name],
            view.entity_key,
            tuple(view.feature_names),
            view.ttl,
            matched_column(view.name) if keep_matches else None,
        )
        by_key.setdefault(view.entity_key, []).append(side)
    out = left
    for key, sides in by_key.items():
        out = asof_join(out, sides, ts_col, KEY_CELLS.get(key, sides[0].ttl))
    return out


def on_demand(epoch_col: str = "request_ts_epoch") -> list[Column]:
    """The request-time features: UTC hour of day and weekend flag."""
    return [c.alias(name) for name, c in calendar_features(epoch_col).items()]


def feature_columns(service: Service = SKIP_V1) -> list[str]:
    return service.feature_names


def training_set(labels: DataFrame, view_rows: dict[str, DataFrame], service: Service = SKIP_V1,
                 keep_matches: bool = False) -> DataFrame:
    """Labels joined point-in-time to every stored view, plus calendar features.

    One row per label; no feature row stamped after the label time is used.
    """
    joined = retrieve(labels, view_rows, TS, service, keep_matches)
    stored = [f for v in service.stored_views for f in v.feature_names]
    extra = [matched_column(v.name) for v in service.stored_views] if keep_matches else []
    return joined.select(*LABEL_COLUMNS, *stored, *on_demand(), *extra)


def request_features(requests: DataFrame, view_rows: dict[str, DataFrame],
                     service: Service = SKIP_V1) -> DataFrame:
    """Requests with the features as they stood at each request time."""
    with_time = requests.select(*REQUEST_COLUMNS).withColumn("__t", from_epoch_seconds("request_ts_epoch"))
    joined = retrieve(with_time, view_rows, "__t", service)
    stored = [f for v in service.stored_views for f in v.feature_names]
    return joined.select(*REQUEST_COLUMNS, *stored, *on_demand())


def user_skip_rate_as_of(labels: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Each label with the listener's trailing-week features known at its time."""
    side = AsOfSide(user_stats, "user_id", tuple(USER_STATS.feature_names), USER_STATS.ttl, "feature_ts")
    joined = asof_join(labels, [side], TS, KEY_CELLS["user_id"])
    return joined.select("event_id", "user_id", TS, "feature_ts", *USER_STATS.feature_names)


def coverage_by_day(training: DataFrame, service: Service = SKIP_V1) -> DataFrame:
    """Per label date and stored view: labels, labels matched within the TTL, and their share."""
    views = service.stored_views
    stacked = training.select(
        F.to_date(TS).alias("label_date"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(v.name).alias("view_name"), F.col(matched_column(v.name)).isNotNull().alias("hit"))
                    for v in views
                ]
            )
        ).alias("m"),
    )
    return (
        stacked.groupBy("label_date", F.col("m.view_name").alias("view_name"))
        .agg(F.count(F.lit(1)).alias("labels"), F.count_if("m.hit").alias("matched"))
        .withColumn("match_rate", F.col("matched").cast("double") / F.col("labels").cast("double"))
    )


def skew_free_counts(labels: DataFrame, events: DataFrame) -> DataFrame:
    """Per label: plays and skips of its track in exactly the hour before the label time."""
    counted = trailing_counts_at(
        labels.select("event_id", "track_id", TS), events.select("track_id", TS, "skipped"),
        "track_id", timedelta(hours=1),
    )
    return counted.select(
        "event_id", "track_id", TS,
        F.col("plays").alias("track_plays_last_1h"),
        F.col("skips").alias("track_skips_last_1h"),
    )


def capped(labels: DataFrame, n: int = 10_000) -> DataFrame:
    """The ``n`` labels with the smallest ``event_id`` (binary order), chosen before retrieval."""
    return labels.orderBy("event_id").limit(n)


def hourly_definition_gap(labels: DataFrame, realtime_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Per label date: how far the clock-hour play count used in training (the
    newest ``track_realtime`` row within its TTL, missing as 0) is from the
    exact count of the track's plays in the hour before the label, which is what
    the sliding streaming feature serves.

    Columns: ``label_date, labels, differing, mean_abs_gap, max_abs_gap``.
    """
    side = AsOfSide(realtime_rows, "track_id", ("track_plays_last_1h",), TRACK_REALTIME.ttl)
    clock = asof_join(labels.select("event_id", "track_id", TS), [side], TS, KEY_CELLS["track_id"])
    exact = skew_free_counts(labels, events).select("event_id", F.col("track_plays_last_1h").alias("exact"))
    gaps = clock.join(exact, "event_id").select(
        F.to_date(TS).alias("label_date"),
        F.abs(F.coalesce(F.col("track_plays_last_1h"), F.lit(0)) - F.col("exact")).alias("gap"),
    )
    return gaps.groupBy("label_date").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("gap") > 0).alias("differing"),
        F.avg("gap").alias("mean_abs_gap"),
        F.max("gap").alias("max_abs_gap"),
    )
