"""Draw documents that look like a target set, by importance of hashed word runs.

A text's features are its words and pairs of neighbouring words, hashed to
buckets by CRC-32. Each slice of texts gets an Aho-Corasick automaton over its
distinct words, bounded by delimiters, that carry their CRC and length. One scan
emits these for every word in order, and the CRC of a pair follows from its two
words without reading them again. Buckets that are more frequent in the target
than in the corpus weigh more, and Gumbel noise turns the highest scores into a
draw without replacement.
"""

from __future__ import annotations

import math
import uuid
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skipwise.llm.arrow_columns import append_columns, utf8_bytes
from skipwise.session import shared_dir

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT_DRAWN = 25
#: A-Z in lower case; digits, letters and bytes of longer characters stay; all else parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _after_zeros(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def zero_byte_tables(powers: int = 32) -> list[np.ndarray]:
    """For each power k, what 2^k zero bytes turn a CRC register into, by its four bytes."""
    one = np.array([[zlib.crc32(b"\0", b << 8 * place) ^ zlib.crc32(b"\0") for b in range(256)]
                    for place in range(4)], np.uint32)
    tables = [one]
    while len(tables) < powers:
        tables.append(np.array([_after_zeros(tables[-1], row) for row in tables[-1]]))
    return tables


ZERO_BYTES = zero_byte_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, second_size: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from their CRCs and the second's length."""
    out = first.copy()
    for power in range(int(second_size.max(initial=0)).bit_length()):
        on = np.flatnonzero(second_size >> power & 1)
        out[on] = _after_zeros(ZERO_BYTES[power], out[on])
    return out ^ second


def word_payloads(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and length of every word of ``data``, which starts and ends with a space."""
    automaton = ahocorasick.Automaton()
    for word in set(data.split(b" ")) - {b""}:
        automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << 32 | len(word))
    if not len(automaton):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    automaton.make_automaton()
    found = np.fromiter((payload for _, payload in automaton.iter(data.decode("latin-1"))), np.uint64)
    return (found >> np.uint64(32)).astype(np.uint32), (found & np.uint64(0xFFFFFFFF)).astype(np.int64)


def feature_buckets(texts: list[bytes], buckets: int) -> pa.Array:
    """For each text, the buckets of its words and pairs of neighbouring words."""
    data = b" ".join([b"", *texts, b""]).translate(WORD_BYTES)
    crc, size = word_payloads(data)
    spaced = np.frombuffer(data, np.uint8) == 32
    begun = np.concatenate(([0], np.cumsum(spaced[:-1] & ~spaced[1:])))  # words begun before each byte
    words = np.diff(begun[np.cumsum([0, *(len(t) + 1 for t in texts)])])
    values = np.zeros((len(crc), 2), np.int16)
    values[:, 0] = crc % buckets
    space = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    before = joined_crc(crc, space, np.ones(len(crc), np.int64))[:-1]
    values[:-1, 1] = joined_crc(before, crc[1:], size[1:]) % buckets
    whole = np.ones((len(crc), 2), bool)
    whole[np.cumsum(words)[words > 0] - 1, 1] = False  # a text's last word starts no pair
    offsets = np.cumsum([0, *np.maximum(2 * words - 1, 0)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[whole]))


def with_features(df: DataFrame, text: str, buckets: int) -> DataFrame:
    """``df`` with features, the buckets of each text; a null text has none."""
    return append_columns(df, text, "features array<short>", lambda batch: [
        feature_buckets([t or b"" for t in utf8_bytes(batch.column(text))], buckets)])


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the whole table."""
    counts = np.zeros(buckets)
    for row in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat that one occurrence of each bucket speaks for the target, rounded down."""
    s, t = corpus.sum() + len(corpus), target.sum() + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, target)], np.int64)


def resample_to_target(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT_DRAWN,
                       seed: int = 7) -> DataFrame:
    """For every document its id, n_features, weight, score and rank in the draw.

    ``weight`` is the mean gain of the features, rounded down; 0 without any.
    ``percent`` of the documents with ``min_words`` words are drawn; the rank of
    others is null, and so are score and rank without an id. Equal scores rank
    by id. Any other columns of ``docs`` play no part. ``buckets`` is 32,768 at most.

    Features are scanned once and kept in the shared folder, about as large as
    the texts; only counts by bucket reach the driver. Ranks come from a range
    partitioning, so no task holds more than its share.
    """
    spark = docs.sparkSession
    work = f"{shared_dir(spark)}/resampling-{uuid.uuid4().hex}"
    with_features(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", buckets).drop(
        "text").write.parquet(f"{work}/features")
    features = spark.read.parquet(f"{work}/features")
    wanted = with_features(target.select(F.col(text).alias("text")), "text", buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batch: pa.RecordBatch) -> list:
        lists = batch.column("features")
        n = np.diff(lists.offsets.to_numpy())
        total = np.concatenate(([0], np.cumsum(gains[lists.flatten().to_numpy()])))
        ends = np.cumsum(n)
        return [pa.array(n.astype(np.int64)), pa.array((total[ends] - total[ends - n]) // np.maximum(n, 1))]

    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / 4294967296
    scored = (append_columns(features, "features", "n_features long, weight long", weigh).drop("features")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))))
              .withColumn("open", F.when(F.col("n_features") >= 2 * min_words - 1, F.col("score"))))
    order = [F.col("open").desc_nulls_last(), F.col("doc_id")]
    (scored.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("part", F.spark_partition_id())
     .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1)
     .write.parquet(f"{work}/ordered"))
    ordered = spark.read.parquet(f"{work}/ordered")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.count("open").alias("n_open"))
    drawn = percent * (parts.agg(F.sum("n_open")).first()[0] or 0) // 100
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place")
    return ordered.join(before, "part").select(
        F.col("doc_id").alias(doc_id), "n_features", "weight", "score",
        F.when(F.col("open").isNotNull() & (rank <= drawn), rank).alias("rank"))
