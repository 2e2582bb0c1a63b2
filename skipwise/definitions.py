"""Feature views and services: one definition drives building, checking,
retrieval, online lookup and the model's input order.

A *stored view* has an entity key, typed features and a time to live, and its
rows are ``(key, event_timestamp, features...)`` where ``event_timestamp`` is the
exclusive end of the interval the row summarises. An *on-demand view* has no
key and is computed from request columns. A *service* is the ordered list of
features a model consumes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, functions as F, types as T

TIMESTAMP_COL = "event_timestamp"

_TYPES = {
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type for a type name as written in a feature spec."""
    try:
        return _TYPES[name.lower()]
    except KeyError as exc:
        raise ValueError(f"unsupported feature type {name!r}") from exc


@dataclass(frozen=True)
class Feature:
    name: str
    dtype: str

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.dtype)


@dataclass(frozen=True)
class FeatureView:
    """A stored feature view: entity key, typed features and a time to live."""

    name: str
    entity_key: str | None
    features: tuple[Feature, ...]
    ttl: timedelta | None

    @property
    def on_demand(self) -> bool:
        return self.entity_key is None

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]

    @property
    def columns(self) -> list[str]:
        """Columns of the stored table, in order."""
        return [self.entity_key, TIMESTAMP_COL, *self.feature_names]

    @property
    def schema(self) -> T.StructType:
        fields = [
            T.StructField(self.entity_key, T.StringType()),
            T.StructField(TIMESTAMP_COL, T.TimestampType()),
        ]
        fields += [T.StructField(f.name, f.spark_type) for f in self.features]
        return T.StructType(fields)

    @property
    def ttl_seconds(self) -> int:
        return int(self.ttl.total_seconds())


@dataclass(frozen=True)
class Service:
    """A model's input: features in model order, grouped by view."""

    name: str
    features: tuple[tuple[str, Feature], ...]  # (view name, feature) in model order
    views: dict[str, FeatureView] = field(hash=False, compare=False)

    @property
    def feature_names(self) -> list[str]:
        return [f.name for _, f in self.features]

    @property
    def stored_views(self) -> list[FeatureView]:
        return [v for v in self.views.values() if not v.on_demand]

    @property
    def on_demand_views(self) -> list[FeatureView]:
        return [v for v in self.views.values() if v.on_demand]


# The skip_v1 service of the music feature store, in model order.
USER_STATS = FeatureView(
    "user_stats",
    "user_id",
    (
        Feature("user_skip_rate_7d", "float"),
        Feature("user_plays_7d", "bigint"),
        Feature("user_avg_play_ms", "float"),
    ),
    timedelta(days=2),
)
TRACK_STATS = FeatureView(
    "track_stats",
    "track_id",
    (
        Feature("track_lifetime_plays", "bigint"),
        Feature("track_lifetime_skip_rate", "float"),
        Feature("genre", "int"),
        Feature("tempo", "float"),
    ),
    timedelta(days=2),
)
TRACK_REALTIME = FeatureView(
    "track_realtime",
    "track_id",
    (
        Feature("track_plays_last_1h", "bigint"),
        Feature("track_skips_last_1h", "bigint"),
    ),
    timedelta(hours=2),
)
REQUEST_FEATURES = FeatureView(
    "request_features",
    None,
    (Feature("hour_of_day", "int"), Feature("is_weekend", "boolean")),
    None,
)
SKIP_V1 = Service(
    "skip_v1",
    tuple((v.name, f) for v in (USER_STATS, TRACK_STATS, TRACK_REALTIME, REQUEST_FEATURES)
          for f in v.features),
    {v.name: v for v in (USER_STATS, TRACK_STATS, TRACK_REALTIME, REQUEST_FEATURES)},
)


def service_from_specs(specs: DataFrame, service_name: str) -> Service:
    """Build a service from a feature-spec table.

    The table has one row per feature (``feature_name, view_name, position,
    dtype, entity_key, ttl_seconds, service_name``). It is service metadata of a
    few rows, so it is read to the driver.
    """
    rows = (
        specs.where(F.col("service_name") == service_name)
        .select("feature_name", "view_name", "position", "dtype", "entity_key", "ttl_seconds")
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no features for service {service_name!r}")
    ordered: list[tuple[str, Feature]] = []
    grouped: dict[str, list] = {}
    for r in rows:
        feat = Feature(r["feature_name"], r["dtype"])
        ordered.append((r["view_name"], feat))
        grouped.setdefault(r["view_name"], []).append(r)
    views = {}
    for name, members in grouped.items():
        keys = {m["entity_key"] for m in members}
        ttls = {m["ttl_seconds"] for m in members}
        if len(keys) != 1 or len(ttls) != 1:
            raise ValueError(f"view {name!r} has inconsistent key or ttl in the specs")
        key, ttl = keys.pop(), ttls.pop()
        views[name] = FeatureView(
            name,
            key,
            tuple(Feature(m["feature_name"], m["dtype"]) for m in members),
            None if ttl is None else timedelta(seconds=int(ttl)),
        )
    return Service(service_name, tuple(ordered), views)


class ColumnMismatchError(ValueError):
    """A view's output columns differ from its definition."""


def conform(df: DataFrame, view: FeatureView) -> DataFrame:
    """Check that ``df`` has exactly the view's columns, then cast to its schema.

    Names are compared as sets; the error lists missing and unexpected names.
    """
    expected = set(view.columns)
    actual = set(df.columns)
    missing = sorted(expected - actual)
    unexpected = sorted(actual - expected)
    if missing or unexpected:
        raise ColumnMismatchError(
            f"view {view.name}: missing columns {missing}, unexpected columns {unexpected}"
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in view.schema.fields])
