import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from skipwise.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of at most three differing bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_fingerprint_equals_plain_version_and_spark_hash(spark):
    for text in [None, "", " \t", "One", "one two", "É É é a B c a b C", "x " * 50 + "nbsp word"]:
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)
    assert spark.range(1).select(F.xxhash64(F.lit("a b ç"))).first()[0] == np.uint64(
        xxhash.xxh64_intdigest("a b ç".encode(), 42)).astype(np.int64)


def test_bit_sliced_distances_equal_popcounts():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    near = np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for _ in range(5)])
    near[:80] ^= np.uint64(0b10110000)
    for radius in (1, 3, 6):
        i, j = simhash.within_radius(base, near, radius)
        want = {(a, b) for a, x in enumerate(base.tolist()) for b, y in enumerate(near.tolist())
                if (x ^ y).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist(), strict=True)) == want


def test_large_groups_are_linked_across_tiles(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    prints = np.array([(i ^ i >> 1) << 8 for i in range(200)], np.uint64)  # neighbours differ in one bit
    assert set(simhash.linked_groups(np.zeros(200, np.int64), prints, 3)) == {0}
    assert simhash.linked_groups(np.arange(200) // 100, prints << np.uint64(1), 0).tolist() == list(range(200))


def test_components_equal_brute_force(spark):
    random.seed(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "a b", " A\nb "]
    for _ in range(12):
        long = [random.choice(words) for _ in range(400)]
        for _ in range(4):
            copy = list(long)
            for _ in range(random.randrange(4)):
                copy[random.randrange(400)] = random.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i * 3 + 1, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"])
           for r in simhash.simhash_components(docs).collect()}
    prints = {i * 3 + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_components(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    kept = simhash.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_empty_and_odd_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.simhash_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "lone words here"), (5, "same"), (5, "same"), (7, "same"), (None, "same")]
    got = simhash.simhash_components(spark.createDataFrame(rows, schema))
    assert sorted(((r["doc_id"], r["component_id"]) for r in got.collect()), key=str) == [
        (5, 5), (5, 5), (7, 5), (None, 5), (None, None)]
