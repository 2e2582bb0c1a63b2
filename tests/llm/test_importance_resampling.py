"""Features, weights and the draw against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from skipwise.llm.importance_resampling import joined_crc, resample_to_target, zero_byte_tables

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, target):
    features = {d: plain_features(t) for d, t in docs}
    corpus, wanted = Counter(b for f in features.values() for b in f), Counter(b for t in target for b in plain_features(t))
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = {}
    for d, found in features.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        noise = (int(hashlib.sha256(f"7:{d}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows[d] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    able = sorted((d for d in rows if rows[d][0] >= 39), key=lambda d: (-rows[d][2], d))
    for rank, d in enumerate(able[:len(able) // 4], 1):
        rows[d][3] = rank
    return {d: tuple(r) for d, r in rows.items()}


def test_equals_plain_python(spark):
    docs = [(i, " ".join(f"Wort{(i * j) % 37}" for j in range(i % 50))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "-- !! \n"), (203, "É x " * 30), (204, "a" * 70_000 + " b" * 25), (205, docs[49][1]),
             (206, "\x00a\x7fb\x00" * 20)]
    target = ["wort1 wort2 wort3", None, "WORT5, wort10"]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5)
    got = resample_to_target(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_resample(docs, target)


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30)] * 4 + [(1, "a " * 30)], "doc_id long, text string")
    got = resample_to_target(docs, docs, percent=100)
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got.collect()) == [(0, 0)] * 4 + [(1, 1)]
    assert resample_to_target(docs.limit(0), docs.limit(0)).collect() == []
    assert got.where(F.col("score").isNull()).count() == 4


def test_crc_of_joined_strings():
    import numpy as np

    pairs = [(b"", b""), (b"a", b""), (b"ab ", b"cd"), (b"x" * 5, b"y" * 70_001)]
    crc = [np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1)]
    assert joined_crc(*crc, np.array([len(b) for _, b in pairs])).tolist() == [zlib.crc32(a + b) for a, b in pairs]
    assert len(zero_byte_tables(3)) == 3
