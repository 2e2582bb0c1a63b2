"""Feature tables in a relational database, for stores that serve from SQL.

The Parquet store (:mod:`skipwise.sources.store`) is the default; these
functions read and write the same view schemas over JDBC (the driver jar must
be on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH_ROWS = 10_000


def write_view(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a feature table's rows: truncate and insert in batches of 10,000.

    Truncation keeps the table definition. A JDBC overwrite is not atomic for
    readers; prefer the versioned Parquet store where readers must never see a
    partial table.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", WRITE_BATCH_ROWS)
        .jdbc(url, table, properties=properties or {})
    )


def read_view(
    spark: SparkSession,
    url: str,
    table: str,
    lower: int,
    upper: int,
    partitions: int,
    column: str = "epoch_day",
    properties: dict | None = None,
) -> DataFrame:
    """Read a feature table in ``partitions`` parallel range reads on a numeric column."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )
