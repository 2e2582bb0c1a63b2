"""On-demand features: computed from request columns at training and serving
time alike, never stored.

A feature function either returns Spark columns (preferred: JVM-side, inside
generated code) or, for feature logic written in pandas, runs as an
Arrow-batched ``pandas_udf`` that returns a struct of the declared fields.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skipwise.functions.time import calendar_features


def with_column_features(df: DataFrame, features: Callable[[], dict[str, Column]]) -> DataFrame:
    """Add on-demand features given as Spark columns."""
    return df.withColumns(features())


def with_pandas_features(
    df: DataFrame,
    fn: Callable[..., pd.DataFrame],
    schema: str,
    inputs: list[str],
) -> DataFrame:
    """Add on-demand features computed by pandas code.

    ``fn`` receives one pandas Series per input column (a batch of rows) and
    returns a pandas DataFrame with the fields of ``schema``; Spark runs it over
    Arrow batches in every partition.
    """
    udf = F.pandas_udf(fn, returnType=schema)
    out = df.withColumn("__on_demand", udf(*[F.col(c) for c in inputs]))
    fields = [f.name for f in out.schema["__on_demand"].dataType.fields]
    return out.select(*df.columns, *[F.col(f"__on_demand.{f}").alias(f) for f in fields])


def request_calendar(epoch: str = "request_ts_epoch") -> Callable[[], dict[str, Column]]:
    """The request-time calendar features as a column-feature function."""
    return lambda: calendar_features(epoch)
