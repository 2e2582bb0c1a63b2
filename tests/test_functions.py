from skipwise.functions.encoding import encode_category, hash_bucket


def test_genre_codes_compare_exactly(spark):
    codes = spark.createDataFrame([("jazz", 3), ("pop", 4)], "genre string, code int")
    df = spark.createDataFrame([("a", "jazz"), ("b", "Jazz"), ("c", " jazz"), ("d", None), ("e", "pop")],
                               "id string, genre string")
    got = dict(encode_category(df, "genre", codes, out="genre").select("id", "genre").collect())
    assert got == {"a": 3, "b": -1, "c": -1, "d": -1, "e": 4}


def test_tempo_bucket_is_stable_and_in_range(spark):
    df = spark.range(0, 500).selectExpr("concat('t_', lpad(cast(id as string), 8, '0')) AS track_id")
    first = dict(df.select("track_id", hash_bucket("track_id").alias("t")).collect())
    second = dict(df.select("track_id", hash_bucket("track_id").alias("t")).collect())
    assert first == second
    assert all(60 <= v < 180 and v == int(v) for v in first.values())
    assert len(set(first.values())) > 60
