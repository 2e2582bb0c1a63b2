"""Mix sources to target weights by Poisson replication.

A document of a source whose target share is r times its present share appears
Poisson(r) times, so the mixture meets the weights in expectation. The count
comes from a hash of the document's id, not from a random stream: a rerun, a
retried task or another partitioning gives the same corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipwise.session import shared_dir

#: A larger rate is the sum of several Poisson counts of at most this mean each.
PART_RATE = 16
#: P(count > LAST_COUNT) is below 1e-16 for PART_RATE.
LAST_COUNT = 64
#: A source's distribution takes about 600 bytes, so this many take 6 MB.
BROADCAST_SOURCES = 10_000


def poisson_cdf(rate: Column) -> Column:
    """P(count <= k) for k = 0 to LAST_COUNT, each term made from the one before."""
    start = F.struct(F.exp(-rate).alias("term"), F.array(F.exp(-rate)).alias("cdf"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * rate / k
        return F.struct(term.alias("term"), F.concat(
            state["cdf"], F.array(F.element_at(state["cdf"], -1) + term)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LAST_COUNT)), start, step, lambda state: state["cdf"])


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def source_rates(df: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5) -> DataFrame:
    """Rows (_source, _parts, _cdf) with each source's distribution of copies.

    ``weights`` gives relative target shares; a source that it leaves out gets none.
    Without it the target share is the source's share to ``power``, which lifts
    small sources. Rows without a source form one of their own, named "" in
    ``weights``. The expected size of the mixture is that of the input.
    """
    sizes = df.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_n"))
    if weights is None:
        target = F.pow(F.col("_n").cast("double"), F.lit(power))
    else:
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
        target = F.coalesce(table[F.coalesce("_source", F.lit(""))], F.lit(0.0))
    sizes = sizes.withColumn("_target", target)
    total = sizes.agg(F.sum("_n").alias("_all"), F.sum("_target").alias("_targets"))
    rate = F.col("_target") / F.col("_targets") * F.col("_all") / F.col("_n")
    # total is a single row, joined to a row for each source
    return (sizes.join(F.broadcast(total), F.lit(True)).withColumn("_rate", rate)
            .withColumn("_parts", F.greatest(F.lit(1), F.ceil(F.col("_rate") / PART_RATE)).cast("int"))
            .select("_source", "_parts", poisson_cdf(F.col("_rate") / F.col("_parts")).alias("_cdf")))


def mix_sources(df: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5,
                seed: int = 1) -> DataFrame:
    """``df`` (doc_id, source, text, ...) replicated to the target weights, in shuffled order.

    The column ``copy`` numbers a document's copies from 1. A row without a
    doc_id is seeded by its text; repeated rows get equal counts. A column named
    copy in ``df`` gives way. An empty table gives an empty mixture.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    draws = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("_cdf", lambda p: p <= uniform(key, part, F.lit(seed)))))
    shared_dir(df.sparkSession)
    rates = source_rates(df, weights, power).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)  # else Spark joins by source and splits a frequent one
    return (df.drop("copy").join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", draws).where("_copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_source", "_parts", "_cdf", "_copies")
            .orderBy(F.xxhash64(key, "copy", F.lit(seed + 1))))
