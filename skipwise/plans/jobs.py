"""Job entry points. Each takes a Spark session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that maintain stored tables write them below the shared folder named by
``spark.checkpoint.dir`` and return what readers of the stored table see.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession, functions as F

from skipwise.definitions import SKIP_V1, TRACK_REALTIME, TRACK_STATS, USER_STATS, service_from_specs
from skipwise.functions.time import utc
from skipwise.plans import views
from skipwise.session import store_root, use_utc
from skipwise.sources.plays import HISTORY_END, HISTORY_START, read_plays, used_events
from skipwise.sources.push_log import PushLog
from skipwise.sources.store import TableStore

INCREMENT_DAY = date(2026, 4, 30)
HOLDOUT_FROM = utc("2026-04-24 00:00")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if name == "plays":
        return read_plays(spark, f"{tables_dir}/plays.parquet")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _setup(spark: SparkSession) -> TableStore:
    use_utc(spark)
    return TableStore(spark, store_root(spark))


# -- stored feature views -------------------------------------------------------


def user_stats_refresh(spark: SparkSession, tables_dir: str, start: datetime = HISTORY_START,
                       end: datetime = HISTORY_END) -> DataFrame:
    """Rebuild the daily ``user_stats`` table as a whole and return it."""
    store = _setup(spark)
    rows = views.build_user_stats(read_table(spark, tables_dir, "plays"), start, end)
    return views.publish_view(store, USER_STATS, rows)


def track_stats_refresh(spark: SparkSession, tables_dir: str, start: datetime = HISTORY_START,
                        end: datetime = HISTORY_END) -> DataFrame:
    """Rebuild the daily ``track_stats`` table as a whole and return it."""
    store = _setup(spark)
    rows = views.build_track_stats(
        read_table(spark, tables_dir, "plays"), read_table(spark, tables_dir, "genre_codes"), start, end
    )
    return views.publish_view(store, TRACK_STATS, rows)


def track_realtime_refresh(spark: SparkSession, tables_dir: str, start: datetime = HISTORY_START,
                           end: datetime = HISTORY_END) -> DataFrame:
    """Rebuild the hourly ``track_realtime`` history as a whole and return it."""
    store = _setup(spark)
    rows = views.build_track_realtime(read_table(spark, tables_dir, "plays"), start, end)
    return views.publish_view(store, TRACK_REALTIME, rows)


def offline_feature_backfill(spark: SparkSession, tables_dir: str, start: datetime = HISTORY_START,
                             end: datetime = HISTORY_END) -> DataFrame:
    """Build, check and write every stored view of the ``skip_v1`` service."""
    store = _setup(spark)
    service = service_from_specs(read_table(spark, tables_dir, "feature_specs"), SKIP_V1.name)
    written = views.backfill(
        store,
        service,
        read_table(spark, tables_dir, "plays"),
        read_table(spark, tables_dir, "genre_codes"),
        start,
        end,
    )
    return spark.createDataFrame(written, "view_name string, rows_written bigint")


def user_stats_daily_increment(spark: SparkSession, tables_dir: str, day: date = INCREMENT_DAY) -> DataFrame:
    """Compute the ``user_stats`` snapshot of one day and replace that day in the store."""
    store = _setup(spark)
    rows = views.user_stats_at(read_table(spark, tables_dir, "plays"), day)
    return views.replace_snapshot(store, USER_STATS, rows, day)


def track_stats_daily_increment(spark: SparkSession, tables_dir: str, day: date = INCREMENT_DAY) -> DataFrame:
    """Compute the ``track_stats`` snapshot of one day and replace that day in the store.

    Lifetime totals are kept in the store, so a daily run reads only new plays.
    """
    from skipwise.plans import lifetime

    store = _setup(spark)
    totals = lifetime.totals_before(store, f"{tables_dir}/plays.parquet", day)
    rows = views.track_stats_from_totals(totals, read_table(spark, tables_dir, "genre_codes"), day)
    return views.replace_snapshot(store, TRACK_STATS, rows, day)


# -- point-in-time training data ---------------------------------------------------


@contextmanager
def _shared_views_and_labels(spark: SparkSession, tables_dir: str):
    """Views and labels from one persisted deduplication of the plays, for jobs
    that run them to completion inside the block."""
    from skipwise.sources.plays import labels_from_events

    plays = read_table(spark, tables_dir, "plays")
    events = views.shared_events(plays).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = views.views_from_events(events, read_table(spark, tables_dir, "genre_codes"))
        yield rows, labels_from_events(events)
    finally:
        events.unpersist()


def _from_shared_views(spark: SparkSession, tables_dir: str, name: str,
                       build: Callable[[dict[str, DataFrame], DataFrame], DataFrame]) -> DataFrame:
    """``build(views, labels)``, run over one deduplication of the plays and written as table ``name``."""
    store = _setup(spark)
    with _shared_views_and_labels(spark, tables_dir) as (rows, lab):
        path = store.publish(build(rows, lab), name)
    return spark.read.parquet(path)


def training_set_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the point-in-time training set, write it, and return the written table."""
    from skipwise.plans import training

    return _from_shared_views(spark, tables_dir, "training_set", lambda rows, lab: training.training_set(lab, rows))


def capped_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for the 10,000 labels with the smallest event ids."""
    from skipwise.plans import training

    return _from_shared_views(spark, tables_dir, "capped_training_set",
                              lambda rows, lab: training.training_set(training.capped(lab), rows))


def user_skip_rate_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with its listener's trailing-week skip features as known at play time."""
    from skipwise.plans import training
    from skipwise.sources.plays import labels

    _setup(spark)
    plays = read_table(spark, tables_dir, "plays")
    return training.user_skip_rate_as_of(labels(plays), views.build_user_stats(plays))


def skew_free_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with its track's plays and skips in exactly the preceding hour."""
    from skipwise.plans import training
    from skipwise.sources.plays import labels

    _setup(spark)
    plays = read_table(spark, tables_dir, "plays")
    return training.skew_free_counts(labels(plays), used_events(plays, ["track_id"], ["skipped"]))


def request_point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests with the offline features as they stood at request time."""
    from skipwise.plans import training

    requests = read_table(spark, tables_dir, "predict_requests")
    return _from_shared_views(spark, tables_dir, "request_features",
                              lambda rows, _: training.request_features(requests, rows))


def feature_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labels per day that found each view's row within its time to live."""
    from skipwise.plans import training

    return _from_shared_views(
        spark, tables_dir, "feature_coverage",
        lambda rows, lab: training.coverage_by_day(training.training_set(lab, rows, keep_matches=True)))


# -- ingestion ------------------------------------------------------------------------


def play_table_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated plays and split valid events from rejected ones with a reason."""
    from skipwise.plans.ingest import split_validated
    from skipwise.sources.plays import validate_plays

    store = _setup(spark)
    path = split_validated(store, validate_plays(read_table(spark, tables_dir, "plays")))
    cols = ["event_id", "user_id", "track_id", "genre", "event_timestamp", "played_ms",
            "track_len_ms", "skipped", "device", "copies", "reason"]
    return spark.read.parquet(path).select(*cols)


def events_to_plays_adapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic event table mapped to play events."""
    from skipwise.sources.plays import events_to_plays

    _setup(spark)
    return events_to_plays(read_table(spark, tables_dir, "events"))


def play_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play messages decoded into typed events or rejected with a reason."""
    from skipwise.sources.messages import decode_plays

    _setup(spark)
    return decode_plays(read_table(spark, tables_dir, "play_messages"))


def play_event_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays as keyed JSON messages, written to a message file sink and returned."""
    from skipwise.sources.messages import publish_plays

    store = _setup(spark)
    path = store.publish(publish_plays(read_table(spark, tables_dir, "plays")), "play_topic_replay")
    return spark.read.parquet(path)


def track_sliding_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track, plays and skips in the hour before every whole minute."""
    from skipwise.operators.snapshots import sliding_hour_counts

    _setup(spark)
    events = used_events(read_table(spark, tables_dir, "plays"), ["track_id"], ["skipped"])
    return sliding_hour_counts(events, "track_id").select(
        "track_id",
        "event_timestamp",
        F.col("plays").alias("track_plays_last_1h"),
        F.col("skips").alias("track_skips_last_1h"),
    )


def archived_plays_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic table by date and hour, then rebuild hourly track counts from the archive."""
    from skipwise.plans.ingest import hourly_counts_from_archive
    from skipwise.sources.archive import write_archive

    store = _setup(spark)
    archive = f"{store.root}/play_archive/{store.new_version()}"
    write_archive(read_table(spark, tables_dir, "play_messages"), archive)
    rows = hourly_counts_from_archive(spark, archive)
    return views.publish_view(store, TRACK_REALTIME, rows)


# -- online store ---------------------------------------------------------------------


def online_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the online tables: newest row per entity of each stored view in the range."""
    from skipwise.operators.online import unified_online
    from skipwise.plans.online import materialize_views

    store = _setup(spark)
    with _shared_views_and_labels(spark, tables_dir) as (rows, _):
        tables = materialize_views(store, rows)
    return unified_online(tables, SKIP_V1)


def online_materialize_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly incremental materialization of pushed realtime rows; the final online table."""
    from skipwise.plans.online import replay_incremental

    store = _setup(spark)
    return replay_incremental(store, read_table(spark, tables_dir, "track_pushes"))


def push_online_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply streamed window pushes; the newest window per track wins."""
    from skipwise.plans.online import apply_pushes

    store = _setup(spark)
    return apply_pushes(store, read_table(spark, tables_dir, "track_pushes"), f"online/track_realtime-{store.new_version()}")


def push_log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold a log of pushed windows into its history and current tables; return the history."""
    from skipwise.sources.push_log import marked_current

    store = _setup(spark)
    log = PushLog(store, f"online/pushes-{store.new_version()}")
    log.append(read_table(spark, tables_dir, "track_pushes"), 0)
    log.fold()
    return marked_current(log)


def live_feature_serving(spark: SparkSession, tables_dir: str, log: PushLog) -> DataFrame:
    """Features served to each request: daily ones as of its time, and the windows a stream pushed to ``log``."""
    from skipwise.plans.online import live_features

    requests = read_table(spark, tables_dir, "predict_requests")
    return _from_shared_views(spark, tables_dir, "served_live",
                              lambda rows, _: live_features(requests, rows, log.history()))


def archive_to_online_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge archived messages into the plays, rebuild the daily views and load their online tables."""
    from skipwise.plans.daily_cycle import merged_history, refresh_daily_tables

    store = _setup(spark)
    path = store.publish(
        merged_history(read_table(spark, tables_dir, "plays"), read_table(spark, tables_dir, "play_messages")),
        "merged_plays")
    return refresh_daily_tables(store, spark.read.parquet(path), read_table(spark, tables_dir, "genre_codes"))


def late_play_repair(spark: SparkSession, tables_dir: str, delay: timedelta | None = None) -> DataFrame:
    """Correct the stored feature rows that were computed before all their plays had arrived; return them."""
    from skipwise.plans import late_plays
    from skipwise.plans.daily_cycle import history_with_arrival

    store = _setup(spark)
    history = history_with_arrival(read_table(spark, tables_dir, "plays"), read_table(spark, tables_dir, "play_messages"))
    events = used_events(history, [], [*views.SHARED_COLUMNS, "arrived_at"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = late_plays.repaired_rows(events, read_table(spark, tables_dir, "genre_codes"),
                                        late_plays.COMPUTE_DELAY if delay is None else delay)
        repaired = spark.read.schema(rows.schema).parquet(store.publish(rows, "late_play_repairs"))
    finally:
        events.unpersist()
    for view in SKIP_V1.stored_views:
        own = repaired.where(F.col("view_name") == view.name).withColumnRenamed("entity_id", view.entity_key)
        views.replace_rows(store, view, own.select(*view.columns))
    return repaired


def _online_tables(spark: SparkSession, tables_dir: str):
    from skipwise.plans.online import online_tables

    store = _setup(spark)
    with _shared_views_and_labels(spark, tables_dir) as (rows, _):
        tables = online_tables(store, rows, read_table(spark, tables_dir, "track_pushes"))
    return store, tables


def online_feature_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features served for each scoring request from the online tables."""
    from skipwise.plans.online import lookup_features

    _, tables = _online_tables(spark, tables_dir)
    return lookup_features(read_table(spark, tables_dir, "predict_requests"), tables)


# -- model -----------------------------------------------------------------------------


def _service(spark: SparkSession, tables_dir: str):
    return service_from_specs(read_table(spark, tables_dir, "feature_specs"), SKIP_V1.name)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row as the model's fixed-order vector of eleven floats and a 0/1 label."""
    from skipwise.plans import model, training

    service = _service(spark, tables_dir)
    return _from_shared_views(
        spark, tables_dir, "feature_vectors",
        lambda rows, lab: model.training_vectors(training.training_set(lab, rows), service.feature_names))


def _train(spark: SparkSession, tables_dir: str, store: TableStore):
    from skipwise.plans import model, training

    service = _service(spark, tables_dir)
    with _shared_views_and_labels(spark, tables_dir) as (rows, lab):
        vectors = model.training_vectors(training.training_set(lab, rows), service.feature_names)
        vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
        vectors.count()
    fitted = model.fit(vectors)
    path = model.save(store, fitted, service.feature_names, tables_dir)
    return fitted, vectors, path


def skip_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the skip classifier on every training row, save it, and score the rows
    with the reloaded model; the scores are written beside the model and returned."""
    from skipwise.plans import model

    store = _setup(spark)
    fitted, vectors, path = _train(spark, tables_dir, store)
    try:
        reloaded, _ = model.load(spark, path)
        scores = store.publish(model.score(reloaded, vectors, ["event_id"]), "models/skip_v1_training_scores")
    finally:
        vectors.unpersist()
    return spark.read.parquet(scores)


def skip_model_holdout(spark: SparkSession, tables_dir: str, cutoff: datetime = HOLDOUT_FROM) -> DataFrame:
    """Train on plays before ``cutoff``, score the later ones, and write metrics and model."""
    from skipwise.plans import holdout, model, training

    store = _setup(spark)
    service = _service(spark, tables_dir)
    vectors = _from_shared_views(
        spark, tables_dir, "holdout/vectors", lambda rows, lab: model.training_vectors(
            training.training_set(lab, rows), service.feature_names, ["event_timestamp"]))
    older = vectors.where(F.col("event_timestamp") < F.lit(cutoff))
    share = older.agg(F.avg("label")).first()[0]
    fitted = model.fit(older)
    model.save(store, fitted, service.feature_names, tables_dir, model.HOLDOUT_TABLE, cutoff)
    later = vectors.where(F.col("event_timestamp") >= F.lit(cutoff))
    scores = spark.read.parquet(store.publish(model.score(fitted, later, ["event_id", "label"]), "holdout/scores"))
    store.publish(holdout.holdout_metrics(scores, share), "holdout/metrics")
    return scores


def _model_for(spark: SparkSession, tables_dir: str, store: TableStore):
    from skipwise.plans import model

    path = model.latest_for(store, tables_dir)
    if path is None:
        _, vectors, path = _train(spark, tables_dir, store)
        vectors.unpersist()
    return model.load(spark, path)


def batch_skip_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score distinct requests from online features with the saved model; log what was served."""
    from skipwise.operators.vectors import feature_vector
    from skipwise.plans import model
    from skipwise.plans.online import lookup_features

    store, tables = _online_tables(spark, tables_dir)
    fitted, order = _model_for(spark, tables_dir, store)
    requests = read_table(spark, tables_dir, "predict_requests").dropDuplicates()
    served = lookup_features(requests, tables).withColumn("features", feature_vector(order))
    scored = model.score(fitted, served, [c for c in served.columns if c != "features"])
    log_path = store.table_dir("served_log")
    model.append_served_log(model.served_log_rows(scored, order), log_path)
    return scored.select("request_id", "request_ts_epoch", "p_skip")


def listener_track_ranking(spark: SparkSession, tables_dir: str, at: datetime = HISTORY_END, tracks: int = 100) -> DataFrame:
    """The most played tracks at ``at``, ranked for every active listener by the model's skip probability."""
    from skipwise.plans import ranking

    store = _setup(spark)
    fitted, order = _model_for(spark, tables_dir, store)
    return _from_shared_views(spark, tables_dir, "track_ranking",
                              lambda rows, _: ranking.rank_tracks(rows, fitted, order, at, tracks))


def served_score_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged score with the play that followed; writes the calibration and training tables."""
    from skipwise.plans import outcomes
    from skipwise.sources.plays import labels

    store = _setup(spark)
    found = outcomes.with_outcomes(read_table(spark, tables_dir, "served_features"),
                                   labels(read_table(spark, tables_dir, "plays")))
    found = spark.read.parquet(store.publish(found, "served_outcomes/lines"))
    store.publish(outcomes.calibration(found), "served_outcomes/calibration")
    store.publish(found.where("event_id is not null"), "served_outcomes/training")
    return found.select("request_id", "request_ts_epoch", "p_skip", "event_id", "event_timestamp", "label")


# -- monitoring --------------------------------------------------------------------------


def served_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of each stored feature as served versus in training."""
    from skipwise.plans import monitoring, training

    served = read_table(spark, tables_dir, "served_features")
    return _from_shared_views(spark, tables_dir, "feature_drift",
                              lambda rows, lab: monitoring.drift_quantiles(served, training.training_set(lab, rows)))


def training_serving_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, how often served values differ from their point-in-time values."""
    from skipwise.plans import monitoring

    service = _service(spark, tables_dir)
    served = read_table(spark, tables_dir, "served_features")
    return _from_shared_views(spark, tables_dir, "serving_skew",
                              lambda rows, _: monitoring.skew_report(served, rows, service))


def served_feature_skew_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged line and view, whether the served values were right, missing, out of date or something else."""
    from skipwise.plans import monitoring

    service = _service(spark, tables_dir)
    served = read_table(spark, tables_dir, "served_features")
    store = _setup(spark)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(store.publish(rows, f"skew_causes_input/{name}"))

    return _from_shared_views(spark, tables_dir, "serving_skew_causes",
                              lambda rows, _: monitoring.skew_causes(served, rows, service, keep=keep))


def hourly_feature_definition_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the gap between the clock-hour play count used in training and
    the exact last-hour count served by the streaming feature."""
    from skipwise.plans import training
    from skipwise.sources.plays import labels

    _setup(spark)
    plays = read_table(spark, tables_dir, "plays")
    return training.hourly_definition_gap(
        labels(plays), views.build_track_realtime(plays), used_events(plays, ["track_id"], ["skipped"])
    )
