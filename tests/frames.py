"""Table folders and frame comparison that the tests share."""

import datetime
import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.01")
TINY = os.path.join(DATA_ROOT, "sf0.001")


def rows_of(df, order):
    """Collect a Spark result as sorted tuples of plain Python values."""
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _normalise(pdf, columns):
    import pandas as pd

    pdf = pdf[columns].copy()
    for c in columns:
        if pdf[c].dtype == object and any(isinstance(v, datetime.date) for v in pdf[c].dropna()[:1]):
            pdf[c] = pd.to_datetime(pdf[c])
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            s = pdf[c]
            if getattr(s.dt, "tz", None) is None:
                s = s.dt.tz_localize("UTC")
            pdf[c] = (s.dt.tz_convert("UTC") - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
    return pdf


def assert_frames_match(spark_df, duck_con, sql, key, float_tol=1e-6):
    """Compare a Spark result with a DuckDB statement row by row on ``key``."""
    import numpy as np

    columns = spark_df.columns
    got = _normalise(spark_df.toPandas(), columns)
    want = _normalise(duck_con.execute(sql).df(), columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in columns:
        a, b = got[c], want[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=float_tol, atol=0.0) | both_nan
            bad = np.flatnonzero(~close)
            assert bad.size == 0, f"column {c}: {bad.size} mismatches, first at {got.iloc[bad[0]].to_dict()} vs {want.iloc[bad[0]].to_dict()}"
        else:
            eq = (a.astype(object).where(a.notna(), None).tolist()
                  == b.astype(object).where(b.notna(), None).tolist())
            if not eq:
                al = a.astype(object).where(a.notna(), None).tolist()
                bl = b.astype(object).where(b.notna(), None).tolist()
                i = next(i for i, (x, y) in enumerate(zip(al, bl)) if x != y)
                raise AssertionError(f"column {c} differs at row {i}: {got.iloc[i].to_dict()} vs {want.iloc[i].to_dict()}")
