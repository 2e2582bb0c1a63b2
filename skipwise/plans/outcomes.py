"""What listeners did after a score was served, for calibration and for training on served features."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, functions as F

from skipwise.definitions import TIMESTAMP_COL as TS
from skipwise.functions.time import from_epoch_seconds
from skipwise.operators.next_event import next_event

HORIZON = timedelta(hours=24)


def with_outcomes(served: DataFrame, labels: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Each distinct log line with the first play of its user and track from the request on.

    Adds ``event_id``, ``event_timestamp`` and ``label``, null where no play followed
    within ``horizon``. One play may be the outcome of several lines.
    """
    lines = served.distinct().withColumn("__t", from_epoch_seconds("request_ts_epoch"))
    return next_event(lines, labels, ["user_id", "track_id"], "__t", TS, "event_id",
                      ["event_id", TS, "label"], horizon).drop("__t")


def calibration(outcomes: DataFrame) -> DataFrame:
    """Per tenth of the score that has an outcome: lines, mean score and share of skips."""
    tenth = F.least(F.floor(F.col("p_skip") * 10), F.lit(9))
    return outcomes.where("event_id is not null").groupBy((tenth / 10).alias("score_from")).agg(
        F.count("*").alias("lines"), F.avg("p_skip").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("skip_share"))
