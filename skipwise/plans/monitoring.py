"""Monitoring: drift of served features against training, and training/serving
skew of logged features against their point-in-time values."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F

from skipwise.definitions import SKIP_V1, TIMESTAMP_COL as TS, FeatureView, Service
from skipwise.functions.time import from_epoch_seconds
from skipwise.operators.asof import AsOfSide, asof_join
from skipwise.plans.training import matched_column, on_demand, retrieve
from skipwise.sources.plays import HISTORY_END, HISTORY_START

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
FLOAT_TYPES = {"float", "double"}
#: Equal values of one key recur seldom, so a search for the newest may take wide cells.
RECURRENCE_CELL = timedelta(days=7)


def _long_values(frame: DataFrame, names: list[str], source: str) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("feature_name"), F.col(n).cast("double").alias("value")) for n in names])
    )
    return (
        frame.select(pairs.alias("p"))
        .select(F.col("p.feature_name").alias("feature_name"), F.lit(source).alias("source"), F.col("p.value").alias("value"))
        .where(F.col("value").isNotNull())
    )


def drift_quantiles(served: DataFrame, training: DataFrame, service: Service = SKIP_V1,
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each stored feature, served versus training.

    Exact-copy log lines count once. ``percentile_approx`` keeps a mergeable
    sketch per group, so each (feature, source) group is summarised map-side and
    never gathered whole; its rank error is at most ``1 / accuracy`` of the group.
    """
    names = [f for v in service.stored_views for f in v.feature_names]
    served_rows = served.dropDuplicates(["request_id"]).select("features.*")
    values = _long_values(served_rows, names, "served").unionByName(_long_values(training, names, "training"))
    summary = values.groupBy("feature_name", "source").agg(
        F.percentile_approx("value", QUANTILES, accuracy).alias("qv")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return summary.select(
        "feature_name", "source", F.explode(F.arrays_zip(qs.alias("q"), F.col("qv").alias("value"))).alias("z")
    ).select("feature_name", "source", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def _differ(served: Column, expected: Column, dtype: str, rel_tol: float) -> Column:
    """Whether two values of a feature are unequal; null equals only null."""
    s, e = served.cast("double"), expected.cast("double")
    unequal = F.abs(s - e) > F.lit(rel_tol) * F.greatest(F.abs(s), F.abs(e)) if dtype in FLOAT_TYPES else s != e
    return (s.isNull() != e.isNull()) | F.coalesce(unequal, F.lit(False))


def skew_report(served: DataFrame, view_rows: dict[str, DataFrame], service: Service = SKIP_V1,
                rel_tol: float = 1e-6) -> DataFrame:
    """Per feature: logged lines compared with point-in-time values at request time.

    A mismatch is one side null and the other not, or both set and unequal;
    floats are equal within ``rel_tol`` of the larger magnitude.
    """
    lines = served.dropDuplicates(["request_id"]).select(
        "request_id", "user_id", "track_id", "request_ts_epoch", F.col("features").alias("__served")
    )
    with_time = lines.withColumn("__t", from_epoch_seconds("request_ts_epoch"))
    expected = retrieve(with_time, view_rows, "__t", service).select("*", *on_demand())
    kinds = {f.name: f.dtype for _, f in service.features}
    pairs = []
    for name in service.feature_names:
        s, e = F.col(f"__served.{name}"), F.col(name)
        pairs.append(
            F.struct(
                F.lit(name).alias("feature_name"),
                _differ(s, e, kinds[name], rel_tol).alias("mismatch"),
                s.isNull().alias("served_null"),
                e.isNull().alias("expected_null"),
            )
        )
    long = expected.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    return long.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if("mismatch").alias("mismatches"),
        F.count_if("served_null").alias("served_nulls"),
        F.count_if("expected_null").alias("expected_nulls"),
    ).withColumn("mismatch_rate", F.col("mismatches").cast("double") / F.col("compared").cast("double"))


def skew_causes(served: DataFrame, view_rows: dict[str, DataFrame], service: Service = SKIP_V1,
                start: datetime = HISTORY_START, end: datetime = HISTORY_END, rel_tol: float = 1e-6,
                keep: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """Why each logged line was served the values it was, one row per line and view.

    ``none``: the values are those known at request time. ``missing``: all are null.
    ``stale``: they are those of an older row of the same key. ``other``: they match
    no row. ``served_ts`` is the time of the row that was served, where one is found.
    ``start`` and ``end`` bound the times of the view rows.

    The views and the judged lines are each used several times. ``keep(rows, name)``
    may write them and return the written table, so that they are computed once.
    """
    view_rows = {v.name: keep(view_rows[v.name], v.name) for v in service.stored_views}
    lines = served.dropDuplicates(["request_id"]).select(
        "request_id", "user_id", "track_id", "request_ts_epoch", F.col("features").alias("__served")
    ).withColumn("__t", from_epoch_seconds("request_ts_epoch"))
    expected = retrieve(lines, view_rows, "__t", service, keep_matches=True).select("*", *on_demand())
    causes = []
    for view in service.views.values():
        right = ~F.greatest(F.lit(False), *(
            _differ(F.col(f"__served.{f.name}"), F.col(f.name), f.dtype, rel_tol) for f in view.features))
        missing = F.coalesce(*(F.col(f"__served.{n}").cast("string") for n in view.feature_names)).isNull()
        known = F.lit(None).cast("timestamp") if view.on_demand else F.col(matched_column(view.name))
        causes.append(F.struct(
            F.lit(view.name).alias("view_name"), known.alias("expected_ts"),
            F.when(right, "none").when(missing, "missing").alias("cause")))
    judged = keep(expected.select(*lines.columns, F.array(*causes).alias("__c")), "judged").select(
        *lines.columns, F.inline("__c"))
    found = None
    for view in service.stored_views:
        open_lines = judged.where(F.col("cause").isNull() & (F.col("view_name") == view.name))
        own = _newest_equal(open_lines, view_rows[view.name], view, start, end, rel_tol)
        found = own if found is None else found.unionByName(own)
    return judged.join(found, ["request_id", "view_name"], "left").select(
        "request_id", "view_name",
        F.coalesce("cause", F.when(F.col("stale_ts").isNotNull(), "stale"), F.lit("other")).alias("cause"),
        F.when(F.col("cause") == "none", F.col("expected_ts")).otherwise(F.col("stale_ts")).alias("served_ts"),
        "expected_ts",
    )


def _newest_equal(lines: DataFrame, rows: DataFrame, view: FeatureView, start: datetime, end: datetime,
                  rel_tol: float) -> DataFrame:
    """Per line, the time of the newest row up to then with its key and served values (``stale_ts``).

    The view's rows are first reduced to those whose values were served, joined on
    the values that compare exactly. An as-of join then finds the newest for each
    line, so a value that recurs every hour costs a line no row per hour.
    """
    key, names = view.entity_key, view.feature_names
    asked = F.struct(F.col(key), *(F.col(f"__served.{n}").alias(n) for n in names))
    exact = [key, *(f.name for f in view.features if f.dtype not in FLOAT_TYPES)]
    close = [f for f in view.features if f.dtype in FLOAT_TYPES]
    served = lines.where(F.col(key).isNotNull()).select(
        "request_id", asked.alias("__asked"), F.least("__t", F.lit(end)).alias("__until"))
    same = [F.col(f"__asked.{c}").eqNullSafe(F.col(c)) for c in exact]
    same += [~_differ(F.col(f"__asked.{f.name}"), F.col(f.name), f.dtype, rel_tol) for f in close]
    equal = rows.join(served.select("__asked").distinct(), same).select("__asked", TS)
    side = AsOfSide(equal, "__asked", (), end - start, "stale_ts")
    return asof_join(served, [side], "__until", RECURRENCE_CELL).select(
        "request_id", "stale_ts", F.lit(view.name).alias("view_name"))
