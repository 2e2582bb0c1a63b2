"""Log-probabilities of texts under a Katz backoff model of their own corpus.

An n-gram seen r times has its Good-Turing discounted share of its context's count.
What the discounts leave goes to words not seen in that context, in proportion to
the model that is one word shorter, so the probabilities of all words add up to one.

Documents are dealt into slices of bounded size. A slice asks once for each of its
distinct n-grams, by hash; the part of the model that owns the hash range adds up
the counts, keeps them as a table, and answers. Contexts get their backoff weights
the same way. Every slice then has what scoring its tokens takes, however large the
model is, and a frequent n-gram costs a row for each slice instead of each occurrence.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skipwise.llm.arrow_columns import utf8_bytes
from skipwise.session import shared_dir

ORDER = 2
SLICE_BYTES = 8 << 20
#: Counts above this are taken as they are.
MAX_DISCOUNTED = 5
START, END = 1, 2
SPACES = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))
EXCHANGED = "kind string, n int, bucket int, slice long, keys binary, figures binary, tally array<long>"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside drop their shuffle files when they end, not when the driver forgets them."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pack(numbers: np.ndarray) -> bytes:
    """Integers as planes of their first bytes, second bytes and so on; those of small ones compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def follow(history: np.ndarray | np.uint64, token: np.ndarray) -> np.ndarray:
    """Hash of a run of tokens from that of all but its last token, and that token."""
    mixed = (history ^ token) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, eight bytes at a time, and the number of words of each text."""
    data = b" ".join([b"", *texts, bytes(8)]).lower().translate(SPACES)
    spaced = np.frombuffer(data, np.uint8)[:-8] == 32
    begins = np.flatnonzero(spaced[:-1] & ~spaced[1:]) + 1
    size = np.flatnonzero(~spaced[:-1] & spaced[1:]) + 1 - begins
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    words, left, at = size.astype(np.uint64), np.arange(len(begins)), 0
    while len(left):
        unused = np.maximum(8 - (size[left] - at), 0).astype(np.uint64) * np.uint64(8)
        words[left] = follow(words[left], eights[begins[left] + at] << unused)
        at += 8
        left = left[size[left] > at]
    return words, np.diff(np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts)]), "right"))


class Tokens:
    """The tokens of some texts: lower-case words and an end, after start marks that are not scored."""

    def __init__(self, texts: list[bytes | None], order: int):
        words, size = hashed_words([t or b"" for t in texts])
        size += 1
        self.doc = np.repeat(np.arange(len(texts)), size)
        self.place = np.arange(len(self.doc)) + (self.doc + 1) * (order - 1)
        self.tokens = np.full(len(self.doc) + len(texts) * (order - 1), START, np.uint64)
        inner = np.ones(len(self.doc), bool)
        inner[np.cumsum(size) - 1] = False
        self.tokens[self.place[inner]] = words
        self.tokens[self.place[~inner]] = END
        self.known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def runs(self, n: int, before: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes of the n tokens that end ``before`` tokens earlier, and which one each token has."""
        if (n, before) not in self.known:
            key = np.full(len(self.place), n, np.uint64)
            for back in range(n - 1 + before, before - 1, -1):
                key = follow(key, self.tokens[self.place - back])
            self.known[n, before] = np.unique(key, return_inverse=True)
        return self.known[n, before]


def questions(kind: str, n: int, part: int, buckets: int, keys: np.ndarray, figures: np.ndarray) -> list[dict]:
    """Rows that carry a slice's keys and figures to the buckets that own their hash ranges."""
    cuts = np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets)).tolist()
    return [{"kind": kind, "n": n, "bucket": b, "slice": part, "keys": pack(np.diff(keys[i:j], prepend=np.uint64(0))),
             "figures": figures[i:j].tobytes()}
            for b, (i, j) in enumerate(zip(cuts, [*cuts[1:], len(keys)], strict=True)) if i < j]


def to_arrow(rows: list[dict]) -> pa.Table:
    kinds = {"kind": pa.string(), "n": pa.int32(), "bucket": pa.int32(), "slice": pa.int64(), "keys": pa.binary(),
             "figures": pa.binary(), "tally": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, pa.schema(list(kinds.items())))


def asked(table: pa.Table, kind: type) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A bucket's questions by slice, the distinct keys, which one each asked key is, all figures, and row cuts."""
    rows = sorted(table.to_pylist(), key=lambda r: r["slice"])
    keys = [np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in rows]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return rows, distinct, at, np.frombuffer(b"".join(r["figures"] for r in rows), kind), np.cumsum([0, *map(len, keys)])


def add_counts(table: pa.Table) -> pa.Table:
    """A bucket's n-gram counts as a table row, and for each slice the counts of the n-grams it asked for.

    Answers are doubled; one more marks the n-gram for the first slice that learns from it.
    """
    rows, keys, at, counts, cuts = asked(table, np.uint32)
    total = np.bincount(at, counts).astype(np.int64)
    learnt = np.flatnonzero(counts)[::-1]
    first = np.full(len(keys), -1)
    first[at[learnt]] = learnt
    answers = 2 * total[at]
    answers[first[first >= 0]] += 1
    own = {"n": rows[0]["n"], "bucket": rows[0]["bucket"]}
    known = total > 0
    by_count = np.bincount(total[known & (total <= MAX_DISCOUNTED + 1)], minlength=MAX_DISCOUNTED + 2)[1:]
    model = own | {"kind": "counts", "keys": pack(np.diff(keys[known], prepend=np.uint64(0))), "figures": pack(total[known]),
                   "tally": [int(total.sum()), int(known.sum()), *by_count.tolist()]}
    return to_arrow([model] + [own | {"kind": "count answers", "slice": r["slice"], "figures": pack(answers[i:j])}
                               for r, i, j in zip(rows, cuts, cuts[1:])])


def add_backoff(table: pa.Table) -> pa.Table:
    """The logarithms of each context's total and backoff weight, as a table row and as answers."""
    rows, keys, at, figures, cuts = asked(table, np.float64)
    count, kept, shorter = (np.bincount(at, column) for column in figures.reshape(-1, 3).T)
    # Without any discount, one more occurrence stands for everything unseen.
    total = np.where(kept < count, count, count + 1)
    weights = np.log10(np.stack([total, np.where(count > 0, (1 - kept / total) / (1 - shorter), 1)], axis=1))
    own = {"n": rows[0]["n"], "bucket": rows[0]["bucket"]}
    known = count > 0
    model = own | {"kind": "backoff", "keys": pack(np.diff(keys[known], prepend=np.uint64(0))),
                   "figures": weights[known].tobytes()}
    return to_arrow([model] + [own | {"kind": "backoff answers", "slice": r["slice"], "figures": weights[at[i:j]].tobytes()}
                               for r, i, j in zip(rows, cuts, cuts[1:])])


def good_turing(by_count: list[int], highest: int = MAX_DISCOUNTED) -> np.ndarray:
    """What is left of counts 0 to ``highest``, from how many n-grams occur once, twice and so on.

    If these are too few for sound discounts, fewer counts are discounted, or none.
    """
    out = np.arange(highest + 1, dtype=float)
    for top in range(highest, 1, -1):
        n = np.array(by_count[:top + 1], float)
        if n.all():
            r = np.arange(1, top + 1)
            beyond = (top + 1) * n[top] / n[0]
            share = ((r + 1) * n[1:] / n[:-1] / r - beyond) / (1 - beyond) if beyond != 1 else np.zeros(top)
            if ((share > 0) & (share < 1)).all():
                out[1:top + 1] *= share
                break
    return out


class Scorer:
    """Scores the tokens of one slice from the answers to its questions."""

    def __init__(self, tokens: Tokens, answers: pa.Table, totals: dict[int, list[int]]):
        self.tokens, self.totals = tokens, totals
        self.answers: dict[tuple[str, int], list[bytes]] = {}
        for row in sorted(answers.select(["kind", "n", "bucket", "figures"]).to_pylist(), key=lambda r: r["bucket"]):
            self.answers.setdefault((row["kind"], row["n"]), []).append(row["figures"])

    def counts(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of the distinct n-grams, whether this slice speaks for each, and which one each token ends."""
        answers = np.concatenate([unpack(f) for f in self.answers["count answers", n]]).astype(np.int64)
        return answers >> 1, answers & 1 > 0, self.tokens.runs(n)[1]

    def discounted(self, n: int, count: np.ndarray) -> np.ndarray:
        kept = good_turing(self.totals[n][2:])
        return np.where(count < len(kept), kept[np.minimum(count, len(kept) - 1)], count)

    def log_probability(self, n: int) -> np.ndarray:
        """Of each token after the n - 1 before it; an unseen n-gram falls back on the next shorter one."""
        count, _, at = self.counts(n)
        kept = self.discounted(n, count)
        if n == 1:
            total, _, *by_count = self.totals[1]
            lost = sum(r * k for r, k in enumerate(by_count[:MAX_DISCOUNTED], 1)) - np.dot(
                good_turing(by_count)[1:], by_count[:MAX_DISCOUNTED])
            lost, total = (lost, total) if lost > 0 else (1, total + 1)
            return np.log10(np.where(count > 0, kept, lost) / total)[at]
        weights = np.frombuffer(b"".join(self.answers["backoff answers", n])).reshape(-1, 2)
        log_total, log_weight = weights[self.tokens.runs(n - 1, 1)[1]].T
        seen = count[at] > 0
        return np.where(seen, np.log10(np.where(count > 0, kept, 1))[at] - log_total,
                        log_weight + self.log_probability(n - 1))

    def context_sums(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Contexts, and of the n-grams this slice speaks for: counts, discounted counts, shorter model's shares."""
        count, speaks, at = self.counts(n)
        contexts, context = self.tokens.runs(n - 1, 1)
        token = np.empty(len(count), np.int64)
        token[at] = np.arange(len(at))
        token = token[speaks]
        shares = count[speaks], self.discounted(n, count)[speaks], 10 ** self.log_probability(n - 1)[token]
        return contexts, np.stack([np.bincount(context[token], s, len(contexts)) for s in shares], axis=1)


def katz_scores(docs: DataFrame, learnt: Column, text: str = "text", doc_id: str = "doc_id", order: int = ORDER,
                slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Each document's id, ``learnt``, token counts and log10 probabilities.

    The model learns from the documents where ``learnt`` is true. Any word it does
    not know is one unknown word. A null or empty text is an end alone. ``base_score`` is the
    add-one score by single tokens. Other columns of ``docs`` play no part.

    The model is kept in the shared folder: packed counts by n-gram length and hash
    range, and weights by context. Only its totals reach the driver.
    """
    spark = docs.sparkSession
    work = f"{shared_dir(spark)}/katz-{uuid.uuid4().hex}"
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(learnt, F.lit(False)).alias("learnt"),
                       F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")) + F.count("*")).first()[0] or 0
    buckets = size // slice_bytes + 1
    slices = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets))).groupBy("slice")

    def ask_counts(table: pa.Table) -> pa.Table:
        tokens = Tokens(utf8_bytes(table.column("text").combine_chunks()), order)
        learns = table.column("learnt").to_numpy()[tokens.doc]
        own, found = table.column("slice")[0].as_py(), []
        for n in range(1, order + 1):
            keys, at = tokens.runs(n)
            found += questions("counts", n, own, buckets, keys, np.bincount(at, learns, len(keys)).astype(np.uint32))
        return to_arrow(found)

    def scorer(table: pa.Table, answers: pa.Table) -> Scorer:
        return Scorer(Tokens(utf8_bytes(table.column("text").combine_chunks()), order), answers, totals)

    def ask_backoff(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda table, answers: to_arrow(questions(
            "backoff", n, table.column("slice")[0].as_py(), buckets, *scorer(table, answers).context_sums(n)))

    with shuffles_freed(spark):
        slices.applyInArrow(ask_counts, EXCHANGED).groupBy("n", "bucket").applyInArrow(
            add_counts, EXCHANGED).write.partitionBy("kind").parquet(f"{work}/1")
        counted = spark.read.schema(EXCHANGED).parquet(f"{work}/1")
        tallies = counted.where("kind = 'counts'").groupBy("n").agg(
            *(F.sum(F.col("tally")[i]) for i in range(MAX_DISCOUNTED + 3)))
        totals = {r[0]: list(r[1:]) for r in tallies.collect()}
        answers = counted.where("kind = 'count answers'")
        for n in range(2, order + 1):
            slices.cogroup(answers.groupBy("slice")).applyInArrow(ask_backoff(n), EXCHANGED).groupBy(
                "bucket").applyInArrow(add_backoff, EXCHANGED).write.partitionBy("kind").parquet(f"{work}/{n}")
            answers = answers.unionByName(
                spark.read.schema(EXCHANGED).parquet(f"{work}/{n}").where("kind = 'backoff answers'"))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = scorer(table, answers)
        count, _, at = found.counts(1)
        total, distinct = totals[1][:2]
        doc, texts = found.tokens.doc, table.num_rows
        made = {
            "n_tokens": np.bincount(doc, minlength=texts),
            "n_known": np.bincount(doc, count[at] > 0, texts).astype(np.int64),
            "train_tokens": np.full(texts, total),
            "base_score": np.bincount(doc, np.log10((count + 1) / (total + distinct + 1))[at], texts),
            "score": np.bincount(doc, found.log_probability(order), texts)}
        return pa.table({"doc_id": table.column("doc_id"), "learnt": table.column("learnt")} | made)

    long, double = T.LongType(), T.DoubleType()
    schema = T.StructType([rows.schema["doc_id"], rows.schema["learnt"], *(
        T.StructField(name, kind) for name, kind in (("n_tokens", long), ("n_known", long), ("train_tokens", long),
                                                     ("base_score", double), ("score", double)))])
    return slices.cogroup(answers.groupBy("slice")).applyInArrow(score, schema).withColumnRenamed("doc_id", doc_id)
