"""The raw play archive: every topic message as delivered, in Parquet folders
partitioned by UTC date and hour.

The folder of a message is the date and hour of its payload's event time when
the payload decodes, else of its arrival time, so batch jobs that read a time
range prune to the folders they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skipwise.sources.messages import accepted, decode_plays

ARCHIVE_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "msg_value", "broker_ts"]
MAX_RECORDS_PER_FILE = 10_000


def with_archive_partition(messages: DataFrame) -> DataFrame:
    """Message rows with their archive folder: ``dt`` (date) and ``hour`` (0-23)."""
    decoded = decode_plays(messages, keep=ARCHIVE_COLUMNS)
    when = F.coalesce(F.col("event_timestamp"), F.col("broker_ts"))
    return decoded.select(
        *ARCHIVE_COLUMNS, F.to_date(when).alias("dt"), F.hour(when).cast("int").alias("hour")
    )


def write_archive(messages: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Append messages to the archive (batch form of the archiving stream)."""
    (
        with_archive_partition(messages)
        .hint("rebalance", "dt", "hour")
        .write.mode("append")
        .partitionBy("dt", "hour")
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived messages with their ``dt`` and ``hour`` folder columns."""
    return spark.read.parquet(path)


def dedupe_first_delivery(decoded: DataFrame) -> DataFrame:
    """Accepted events once each, taking the copy with the smallest
    ``(broker_ts, topic_partition, msg_offset)``.

    A grouped ``min_by`` on the uniform ``event_id`` combines map-side.
    """
    fields = ["event_id", "user_id", "track_id", "genre", "event_timestamp", "played_ms",
              "track_len_ms", "skipped", "device"]
    firsts = accepted(decoded, ["broker_ts", "topic_partition", "msg_offset", *fields]).groupBy("event_id").agg(
        F.min_by(F.struct(*fields[1:]), F.struct("broker_ts", "topic_partition", "msg_offset")).alias("e")
    )
    return firsts.select("event_id", "e.*")
