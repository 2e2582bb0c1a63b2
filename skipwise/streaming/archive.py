"""Streaming archive of the raw play topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skipwise.sources.archive import MAX_RECORDS_PER_FILE, with_archive_partition


def start_archive(messages: DataFrame, archive_path: str, checkpoint: str,
                  trigger: dict | None = None,
                  max_records_per_file: int = MAX_RECORDS_PER_FILE) -> StreamingQuery:
    """Every message archived once, as delivered, under ``dt=/hour=`` folders.

    The Parquet file sink records each committed micro-batch in its log, so a
    restart from the checkpoint writes no record twice and skips none; batch
    readers of the folder see exactly the committed records.
    """
    writer = (
        with_archive_partition(messages)
        .writeStream.format("parquet")
        .partitionBy("dt", "hour")
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
