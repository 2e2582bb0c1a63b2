import pandas as pd
from pyspark.sql import functions as F

from skipwise.functions.on_demand import request_calendar, with_column_features, with_pandas_features


def test_pandas_and_column_features_agree(spark):
    def calendar_in_pandas(epoch: pd.Series) -> pd.DataFrame:
        t = pd.to_datetime(epoch, unit="s", utc=True)
        return pd.DataFrame({"hour_of_day": t.dt.hour.astype("int32"), "is_weekend": t.dt.weekday >= 5})

    requests = spark.range(0, 2000).select(
        (F.lit(1704499199) + F.col("id") * 7919).alias("request_ts_epoch")
    )
    by_columns = with_column_features(requests, request_calendar())
    by_pandas = with_pandas_features(
        requests, calendar_in_pandas, "hour_of_day int, is_weekend boolean", ["request_ts_epoch"]
    )
    assert by_pandas.columns == ["request_ts_epoch", "hour_of_day", "is_weekend"]
    assert by_columns.exceptAll(by_pandas).count() == 0
    assert by_pandas.count() == 2000
