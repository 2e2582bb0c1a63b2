"""A hot key: a third of all plays moved to one made-up user. The as-of join
spreads that user's labels over (user, day) cells; with broadcasting off and
adaptive skew splitting enabled at tiny thresholds the result stays exact."""

import contextlib
import io

import duckdb
from frames import SMALL, assert_frames_match
from pyspark.sql import functions as F

from skipwise.plans import reference_sql, training, views
from skipwise.sources.plays import labels, read_plays

FORCED_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_user_matches_sql_with_skew_splitting(spark):
    plays = read_plays(spark, f"{SMALL}/plays.parquet")
    hot = plays.withColumn(
        "user_id", F.when(F.pmod(F.hash("event_id"), F.lit(3)) == 0, F.lit("u_hot")).otherwise(F.col("user_id"))
    )
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("plays_hot", hot.toPandas())
    # Collected times are UTC wall-clock values; make them instants again.
    con.execute("CREATE VIEW plays AS SELECT * REPLACE "
                "(CAST(event_timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' AS event_timestamp) FROM plays_hot")
    previous = {k: spark.conf.get(k, None) for k in FORCED_SKEW}
    for k, v in FORCED_SKEW.items():
        spark.conf.set(k, v)
    try:
        result = training.user_skip_rate_as_of(labels(hot), views.build_user_stats(hot))
        assert result.where(F.col("user_id") == "u_hot").count() > result.count() // 4
        assert_frames_match(result, con, reference_sql("user_skip_rate_as_of"), ["event_id"])
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            result.explain()
        assert "SortMergeJoin" in buffer.getvalue()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_track_is_split(spark):
    """Half the labels moved to one track and one time, which is made up: the joins split it and stay exact."""
    plays = read_plays(spark, f"{SMALL}/plays.parquet")
    codes = spark.read.parquet(f"{SMALL}/genre_codes.parquet")
    rows = {"track_stats": views.build_track_stats(plays, codes), "track_realtime": views.build_track_realtime(plays),
            "user_stats": views.build_user_stats(plays)}
    busiest = plays.groupBy("track_id").count().orderBy(F.desc("count")).first()["track_id"]
    noon = F.expr("timestamp '2026-04-10 12:00:00'")
    moved = F.pmod(F.hash("event_id"), F.lit(2)) == 0
    hot = labels(plays).repartition(8).select(
        "event_id", "user_id", F.when(moved, F.lit(busiest)).otherwise(F.col("track_id")).alias("track_id"),
        F.when(moved, noon).otherwise(F.col("event_timestamp")).alias("event_timestamp"))
    plain = sorted(map(str, training.retrieve(hot, rows, "event_timestamp").collect()))
    previous = {k: spark.conf.get(k, None) for k in FORCED_SKEW}
    for k, v in FORCED_SKEW.items():
        spark.conf.set(k, v)
    try:
        result = training.retrieve(hot, rows, "event_timestamp")
        assert sorted(map(str, result.collect())) == plain
        assert "SortMergeJoin(skew=true)" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
