import random

import numpy as np
import pyarrow as pa
import pytest

from skipwise.llm import suffix_dedup as dedup


def plain_cut(texts):
    """Brute force over every 100-byte string, in the order of ids and starts."""
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        spans = sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))
        out[doc] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), spans)
    return out


def sample_texts():
    random.seed(5)
    words = ["the", "ça", "über", "old", "stone", "x", "river\n"]
    prose = lambda n: " ".join(random.choice(words) + str(random.randrange(50)) for _ in range(n))
    shared = [prose(40) for _ in range(4)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, shared[0][:99], shared[0][:100]]
    for i in range(30):
        texts.append(prose(20) + shared[i % 4][i % 7:] + prose(5) + shared[(i + 1) % 3][:150] + prose(9))
    texts += [texts[-1], texts[-2], texts[12] + texts[13]]
    return {7 * i % 101: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("small_blocks", [False, True])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, small_blocks):
    texts = sample_texts()
    if small_blocks:
        monkeypatch.setattr(dedup, "STARTS_AT_ONCE", 150)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr(
        "text", "doc_id", "1 as start", "'x' as kept_bytes", "2 as gram")
    got = {r["doc_id"]: (bytes(r["kept_bytes"]), r["n_bytes"], r["n_removed"], r["n_spans"])
           for r in dedup.remove_repeats(docs).collect()}
    assert got == plain_cut(texts)


def test_suffix_buckets_find_all_repeated_windows(monkeypatch):
    monkeypatch.setattr(dedup, "BUCKET_SUFFIXES", 50)
    rng = np.random.default_rng(3)
    part = rng.integers(97, 99, 160, np.uint8)
    data = np.concatenate([part, rng.integers(97, 99, 77, np.uint8), part[5:], part[:130], np.full(230, 97, np.uint8)])
    starts = np.arange(len(data) - 99)
    seen, want = set(), []
    for i in starts.tolist():
        window = data[i:i + 100].tobytes()
        if window in seen:
            want.append(i)
        seen.add(window)
    assert dedup.repeated_windows(data, starts).tolist() == want


@pytest.mark.parametrize("crowd", [1, 3])
def test_crowded_grams_give_the_same_result(spark, monkeypatch, crowd):
    monkeypatch.setattr(dedup, "CROWD_RUNS", crowd)
    texts = sample_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (bytes(r["kept_bytes"]), r["n_bytes"], r["n_removed"], r["n_spans"])
           for r in dedup.remove_repeats(docs).collect()}
    assert got == plain_cut(texts)


def test_texts_around_a_crowded_gram_are_spread_and_not_held(monkeypatch):
    line = b"a common line that stands in very many documents"
    blocks = [(i, 0, b"%040d" % i + line + b"%040d" % i) for i in range(50)]
    runs = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "gram": [5] * 50, "run": [1] * 50})
    marked = [g for part in dedup._recurring(iter([runs.slice(0, 20), runs.slice(20)]), 30) for g in part["gram"].to_pylist()]
    assert marked == [5 | dedup.CROWDED] * 50
    cut = pa.RecordBatch.from_arrays(
        [pa.array([b[0] for b in blocks]), pa.array([b[2] for b in blocks], pa.binary()),
         pa.array([[{"gram": g, "run": 29}] for g in marked])], ["doc_id", "text", "_runs"])
    dealt = next(dedup._cut_blocks(iter([cut])))
    assert len(set(dealt["gram"].to_pylist())) == 50
    monkeypatch.setattr(dedup, "_repeats_among", lambda held: pytest.fail("texts around a crowded gram were held"))
    found = list(dedup._find_repeats(iter([dealt])))
    assert sum(part.num_rows for part in found) == 50 * 29


def test_odd_rows(spark):
    text = "one rather long line of words made up for this test " * 2 + "and its end"
    rows = [(3, text), (3, text), (None, text), (9, text)]
    got = dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in got) == [("3", 0), ("3", 0), ("9", len(text)), ("None", 0)]
    assert dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
