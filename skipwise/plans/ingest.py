"""Ingestion pipelines: validating the play table, decoding and publishing the
play topic, adapting a generic event table, and rebuilding features from the
archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skipwise.operators import snapshots
from skipwise.sources.archive import dedupe_first_delivery, read_archive
from skipwise.sources.messages import decode_plays
from skipwise.sources.store import TableStore


def split_validated(store: TableStore, validated: DataFrame) -> str:
    """Write validated plays once, partitioned into ``outcome=valid`` (the clean
    play table) and ``outcome=rejected`` (the quarantine, with reasons).

    Returns the folder of the new version.
    """
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    return store.publish(validated.withColumn("outcome", outcome), "validated_plays", partition_by=["outcome"])


def hourly_counts_from_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """``track_realtime`` history rebuilt from archived messages.

    Decodes, keeps accepted events once (first delivery wins), and counts plays
    and skips per payload track and UTC clock hour, stamped with the hour's end.
    """
    archived = read_archive(spark, archive_path)
    decoded = decode_plays(archived, keep=["topic_partition", "msg_offset", "broker_ts"])
    events = dedupe_first_delivery(decoded).where(F.col("track_id").isNotNull())
    counts = snapshots.tumbling_hour_counts(events, "track_id")
    return counts.select(
        "track_id",
        "event_timestamp",
        F.col("plays").alias("track_plays_last_1h"),
        F.col("skips").alias("track_skips_last_1h"),
    )
