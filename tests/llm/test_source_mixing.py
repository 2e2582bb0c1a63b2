import math

from pyspark.sql import functions as F

from skipwise.llm import source_mixing as mixing


def documents(spark, n=30_000):
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") % 3 == 0, "rare" if n < 1 else "a").when(F.col("id") % 100 == 1, None)
        .when(F.col("id") % 1000 == 2, "tiny").otherwise("b").alias("source"), F.lit(9).alias("copy"))


def test_cdf_equals_poisson(spark):
    for rate in (0.0, 0.3, 4.0, 16.0):
        got = spark.range(1).select(mixing.poisson_cdf(F.lit(rate))).first()[0]
        want, total = [], 0.0
        for k in range(mixing.LAST_COUNT + 1):
            total += math.exp(-rate) * rate ** k / math.factorial(k)
            want.append(total)
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got, want, strict=True))


def test_mixture_meets_the_weights(spark):
    docs = documents(spark)
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 1, "tiny": 1, "": 1})
    assert set(mixed.columns) == set(docs.columns)
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # Tiny documents appear about 280 times each, so their count is a sum of many Poisson parts.
    assert set(shares) == {"a", "b", "tiny", None}
    assert all(abs(n / 7500 - 1) < 0.12 for n in shares.values())
    copies = mixed.where("source = 'b'").groupBy("doc_id").count().agg(F.max("count"), F.count("*")).first()
    assert copies[0] > 1 and copies[1] < 7500


def test_mixture_is_repeatable_and_leaves_out_other_sources(spark):
    docs = documents(spark, 2000)
    first = mixing.mix_sources(docs, {"a": 2})
    again = mixing.mix_sources(docs.repartition(7), {"a": 2})
    rows = [tuple(r) for r in first.select("doc_id", "copy").collect()]
    assert rows == [tuple(r) for r in again.select("doc_id", "copy").collect()]
    assert rows != sorted(rows) and {r["source"] for r in first.select("source").distinct().collect()} == {"a"}


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None)] * 3 + [(1, "x", "s")] * 2
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(
        spark.createDataFrame(rows, schema)).groupBy("source").count().collect()}
    assert all(n % len([r for r in rows if r[2] == s]) == 0 for s, n in counts.items())
