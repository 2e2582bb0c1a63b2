"""The play event table: schema, scan, the rows feature jobs use, validation,
and an adapter from a generic event table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from skipwise.functions.encoding import hex_prefix_int
from skipwise.functions.time import utc

PLAY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("played_ms", T.IntegerType()),
        T.StructField("track_len_ms", T.IntegerType()),
        T.StructField("skipped", T.BooleanType()),
        T.StructField("device", T.StringType()),
    ]
)
PLAY_COLUMNS = [f.name for f in PLAY_SCHEMA.fields]

# The event schema's enumerations: the five genres and two devices a play may carry.
GENRES = ["synthwave", "jazz", "techno", "ambient", "pop"]
DEVICES = ["android", "ios"]

# Default history range of the feature jobs, [start, end) in UTC.
HISTORY_START = utc("2026-03-02")
HISTORY_END = utc("2026-05-01")


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """Scan a play table and cast it to the event schema.

    Column pruning and filters reach the Parquet scan, so jobs that use a few
    columns read only those.
    """
    raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PLAY_SCHEMA.fields])


def read_plays_with_file_time(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_plays` with ``written_at``, when the row's file was written; filters on it skip whole files."""
    raw = spark.read.parquet(path)
    fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in PLAY_SCHEMA.fields]
    return raw.select(*fields, F.col("_metadata.file_modification_time").alias("written_at"))


def in_range(ts: str, start: datetime, end: datetime) -> Column:
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


def used_events(
    plays: DataFrame,
    keys: list[str],
    columns: list[str],
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Rows a feature job counts: non-null keys, time in ``[start, end)``, each event once.

    Repeated rows share their ``event_id`` and are exact copies, so dropping
    repeats of the projected columns keeps each event once. That plans as a
    hash aggregate with map-side combining, shuffled on a hash of the whole
    row (uniform), so a hot user or track does not skew it.
    """
    wanted = list(dict.fromkeys(["event_id", *keys, "event_timestamp", *columns]))
    return in_range_rows(plays, keys, start, end).select(*wanted).distinct()


def in_range_rows(
    plays: DataFrame, keys: list[str], start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> DataFrame:
    """Rows with non-null ``keys`` and a time in ``[start, end)``, repeats kept.

    Enough for bounds such as the earliest and latest used time, which repeats
    do not change, without paying for deduplication.
    """
    cond = in_range("event_timestamp", start, end)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return plays.where(cond)


def labels(
    plays: DataFrame, start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> DataFrame:
    """Label frame: one row per distinct event with user, track, label and time known.

    ``label`` is ``skipped``; ``request_ts_epoch`` is the event time in whole
    seconds, rounded down.
    """
    cond = (
        in_range("event_timestamp", start, end)
        & F.col("user_id").isNotNull()
        & F.col("track_id").isNotNull()
        & F.col("skipped").isNotNull()
    )
    return (
        plays.where(cond)
        .select("event_id", "user_id", "track_id", "event_timestamp", "skipped")
        .distinct()
        .select(
            "event_id",
            "user_id",
            "track_id",
            "event_timestamp",
            F.col("skipped").alias("label"),
            F.unix_seconds("event_timestamp").alias("request_ts_epoch"),
        )
    )


def labels_from_events(events: DataFrame) -> DataFrame:
    """The label frame from already deduplicated in-range events (same rows as :func:`labels`)."""
    return events.where(
        F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("skipped").isNotNull()
    ).select(
        "event_id",
        "user_id",
        "track_id",
        "event_timestamp",
        F.col("skipped").alias("label"),
        F.unix_seconds("event_timestamp").alias("request_ts_epoch"),
    )


def validation_reason(start: datetime = HISTORY_START, end: datetime = HISTORY_END) -> Column:
    """First failing check of a play row: missing, bad_value, out_of_range, else null."""
    any_null = F.lit(False)
    for c in PLAY_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    bad_value = (
        ~F.col("genre").isin(*GENRES)
        | ~F.col("device").isin(*DEVICES)
        | (F.col("played_ms") < 0)
        | (F.col("played_ms") > F.col("track_len_ms"))
    )
    return (
        F.when(any_null, F.lit("missing"))
        .when(bad_value, F.lit("bad_value"))
        .when(~in_range("event_timestamp", start, end), F.lit("out_of_range"))
    )


def validate_plays(
    plays: DataFrame, start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> DataFrame:
    """One row per distinct event with its copy count and rejection reason.

    Values compare exactly; nothing is trimmed or rewritten. Rows sharing an
    ``event_id`` are exact copies, so grouping on the whole row counts them;
    the count combines map-side, so repeated rows cost little to collapse.
    """
    collapsed = plays.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return collapsed.withColumn("reason", validation_reason(start, end))


def events_to_plays(events: DataFrame) -> DataFrame:
    """Map a generic event table (``event_id, ts, user_id, value, props``) to plays.

    ``k`` is the integer in ``props`` (``{"k": 69}``), ``v`` is ``value * 1000``
    rounded half away from zero. Remainders take the dividend's sign. A null
    input gives null in every output derived from it.
    """
    k = F.get_json_object("props", "$.k").cast("bigint")
    v = F.round(F.col("value") * 1000).cast("bigint")
    event_text = F.col("event_id").cast("string")
    track_len = (F.lit(120000) + F.lit(1800) * k).cast("int")
    skipped = (hex_prefix_int(event_text) % 1000) < (F.lit(200) + F.lit(6) * k)
    played = F.when(skipped, v % 30000).otherwise(F.lit(30000) + v % (track_len - 30000))
    genre_idx = k % 5
    genre = F.when(genre_idx >= 0, F.element_at(F.array(*[F.lit(g) for g in GENRES]), (genre_idx + 1).cast("int")))
    return events.select(
        event_text.alias("event_id"),
        F.when(F.col("user_id").isNotNull(), F.format_string("u_%04d", F.col("user_id"))).alias("user_id"),
        F.when(k.isNotNull(), F.format_string("t_%04d", k)).alias("track_id"),
        genre.alias("genre"),
        F.col("ts").cast("timestamp").alias("event_timestamp"),
        played.cast("int").alias("played_ms"),
        track_len.alias("track_len_ms"),
        skipped.alias("skipped"),
        F.when(F.col("event_id").isNotNull(),
               F.when(F.col("event_id") % 2 == 0, "android").otherwise("ios")).alias("device"),
    )
