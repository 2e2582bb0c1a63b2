"""Align two tokenizers' tokens over the same bytes.

Both tokenizers cut a text at certain byte offsets. The shorter list of offsets is
looked up in the longer by galloping: steps that double until they pass the wanted
offset, then a binary search. Offsets found in both cut the tokens into groups, and
each token of one side overlaps a run of tokens of the other. How many documents
link two ids tells true counterparts from chance neighbours.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skipwise.llm.arrow_columns import append_columns
from skipwise.session import shared_dir

#: How byte-level tokenizers split a text before merging.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's split overflows its stack on much longer white space.
LONG_SPACE = re.compile(r"\s{10000}")
LINKS_AT_ONCE = 1 << 21
#: Text aligned at a time; its tokens, groups and links take about fifty times as much memory.
TEXT_AT_ONCE = 2 << 20
#: A pair of ids is one number: A's id above this many bits of B's.
ID_BITS = 20
#: Id pairs whose counts are sent to every executor; 20 bytes each. Beyond that they are joined.
MAX_PAIRS_SENT = 4_000_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class ByteLevelIds:
    """Ids of a byte-level tokenizer file, without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model = json.loads(definition)["model"]
        vocabulary = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()
                      if set(token) <= byte_of.keys()}
        special = {i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in vocabulary.items():
            self.token_bytes[i] = token
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        ranks = {token: i for token, i in vocabulary.items() if i not in special}
        # Merging by id is the same as merging in the file's order only if the ids follow that order.
        self.fast = tiktoken.Encoding("ids", pat_str=WORD_SPLIT, mergeable_ranks=ranks,
                                      special_tokens={}) if merged == sorted(merged) else None

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None or LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


class PieceIds:
    """Ids of a SentencePiece model, without special tokens."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token_bytes = [
            bytes([int(p[1:-1], 16)]) if self.processor.IsByte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.processor.id_to_piece, range(self.processor.vocab_size())))]

    def encode(self, text: str) -> np.ndarray:
        return self.processor.encode_as_numpy(text)


def gallop(wanted: np.ndarray, within: np.ndarray) -> np.ndarray:
    """For each item of ``wanted``, where the first item of ``within`` that is not smaller stands.

    Both ascend, and the last items are equal. Each search starts where that of an
    earlier item ended: first for few items far apart, then for those between.
    """
    found, known = np.zeros(1, np.int64), len(wanted) + 1
    for stride in (4096, 512, 64, 8, 1):
        own = wanted[::stride]
        low = found[np.arange(len(own)) * stride // known]
        high, step, left = low.copy(), 1, np.arange(len(own))
        while len(left):
            high[left] = np.minimum(low[left] + step, len(within)) - 1
            left = left[within[high[left]] < own[left]]
            low[left] = high[left] + 1
            step *= 2
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) >> 1
            below = within[middle] < own[left]
            low[left[below]] = middle[below] + 1
            high[left[~below]] = middle[~below]
            left = left[low[left] < high[left]]
        found, known = low, stride
    return found


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the items that both hold; the shorter drives the search."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = gallop(a, b)
    both = np.flatnonzero(b[at] == a)
    return both, at[both]


def linked_pairs(a: np.ndarray, doc: np.ndarray, b: np.ndarray, first: np.ndarray,
                 n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (document, id pair) numbers with counts, where a[i] links to b[first[i]:first[i] + n[i]].

    At most ``LINKS_AT_ONCE`` links, or those of one token, are laid out at a time;
    a pair may come again in a later part.
    """
    ends = np.cumsum(n)
    start = 0
    while start < len(a):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + LINKS_AT_ONCE, "right")))
        own = slice(start, stop)
        other = np.arange(ends[stop - 1] - done) + np.repeat(first[own] - (ends[own] - n[own] - done), n[own])
        yield np.unique(np.repeat(doc[own] << 2 * ID_BITS | a[own] << ID_BITS, n[own]) | b[other], return_counts=True)
        start = stop


class Aligner:
    """Aligns texts cut by a byte-level tokenizer with the same texts cut by a SentencePiece model."""

    def __init__(self, definition: str, model: bytes):
        self.sides = ByteLevelIds(definition), PieceIds(model)
        self.sizes = [np.array([len(t) for t in s.token_bytes]) for s in self.sides]
        #: Each id as text with what follows it in the description of the groups.
        self.described = pa.array([f"{i}{mark}" for side, marks in zip(self.sides, (",|", (",", ";", "")), strict=True)
                                   for mark in marks for i in range(len(side.token_bytes))])

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text on both sides, none where a side's bytes aren't a space and the text."""
        found = [], []
        for text in texts:
            ids = [self.sides[0].encode(f" {text}"), self.sides[1].encode(text)] if text else [[], []]
            whole = f" {text}".encode()
            for side, own in enumerate(ids):
                if text and b"".join(map(self.sides[side].token_bytes.__getitem__, own.tolist())) != whole:
                    ids = [[], []]
                    break
            for side in (0, 1):
                found[side].append(np.asarray(ids[side], np.int64))
        return found

    def align(self, texts: list[str | None]) -> list:
        """The columns ``ALIGNED`` for each text."""
        encoded = self.encode(texts)
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in encoded)
        a, b = (np.concatenate(side) for side in encoded)
        common_a, common_b = common_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        group_a, group_b = np.diff(common_a, prepend=-1), np.diff(common_b, prepend=-1)
        doc = np.repeat(np.arange(len(texts)), n_a)
        links = np.repeat(group_b, group_a)
        first = np.repeat(common_b + 1 - group_b, group_a)
        n_groups = np.bincount(doc[common_a], minlength=len(texts))
        n_links = np.bincount(doc[common_a], group_a * group_b, len(texts)).astype(np.int64)
        return [n_a, n_b, n_groups, n_links, self.describe(a, b, n_a, n_b, common_a, common_b, group_a, group_b),
                *self.pair_lists(a, doc, b, first, links, len(texts))]

    def describe(self, a, b, n_a, n_b, common_a, common_b, group_a, group_b) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        size_a, size_b = map(len, self.sizes)
        a, b = a.copy(), b + 2 * size_a
        a[common_a] += size_a
        b[common_b] += size_b
        b[np.cumsum(n_b)[n_b > 0] - 1] += size_b  # nothing follows a text's last id
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(common_b + 1 - group_b, group_a)] = a
        codes[np.arange(len(b)) + np.repeat(common_a + 1, group_b)] = b
        parts = self.described.take(pa.array(codes))
        ends = np.frombuffer(parts.buffers()[1], np.int32)[np.cumsum([0, *(n_a + n_b)])] if len(codes) else np.zeros(
            len(n_a) + 1, np.int32)
        return pa.StringArray.from_buffers(len(n_a), pa.py_buffer(ends.astype(np.int32)), parts.buffers()[2] or pa.py_buffer(b""))

    @staticmethod
    def pair_lists(a, doc, b, first, links, texts: int) -> tuple[pa.Array, pa.Array]:
        """Each text's distinct linked pairs and how often it links them."""
        parts = list(linked_pairs(a, doc, b, first, links))
        key, times = map(np.concatenate, zip(*parts, strict=True)) if parts else np.zeros((2, 0), np.int64)
        if len(parts) > 1:
            key, at = np.unique(key, return_inverse=True)
            times = np.bincount(at, times)
        offsets = pa.array(np.searchsorted(key, np.arange(texts + 1) << 2 * ID_BITS).astype(np.int32))
        return (pa.ListArray.from_arrays(offsets, pa.array(key & (1 << 2 * ID_BITS) - 1)),
                pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))))


_aligners: dict[int, Aligner] = {}


def align_tokens(df: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """``df`` with token counts of both sides, groups, links and distinct linked id pairs.

    ``definition`` is the content of a byte-level tokenizer file (side A) and
    ``model`` that of a SentencePiece model file (side B). A encodes a space and the
    text, B the text. Special tokens' strings are plain text. A text has no tokens
    if it is null or empty, or if the tokens of a side don't give it back.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, model))

    def align(batch: pa.RecordBatch) -> list:
        key = hash(shared.value)
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = Aligner(*shared.value)
        return [v if isinstance(v, pa.Array) else pa.array(v)
                for v in _aligners[key].align(batch.column(text).to_pylist())]

    return append_columns(df, text, ALIGNED, align, TEXT_AT_ONCE)


def with_link_counts(aligned: DataFrame, max_sent: int = MAX_PAIRS_SENT) -> DataFrame:
    """``aligned`` without pairs and times, but with n_best and count_sum.

    An id pair counts once for each document that links it. ``count_sum`` adds up
    the counts of a text's links; ``n_best`` counts links whose pair has the highest
    count of all pairs with its A id.

    The aligned rows are kept in the shared folder. The pairs' counts are sent to
    the executors if there are at most ``max_sent``, and joined with the rows otherwise.
    """
    spark = aligned.sparkSession
    work = f"{shared_dir(spark)}/alignment-{uuid.uuid4().hex}"
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]
    aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("own"), "pairs",
                   "times").write.parquet(f"{work}/aligned")
    rows = spark.read.parquet(f"{work}/aligned")
    counted = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    of_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counted.withColumn("best", F.col("docs") == F.max("docs").over(of_a)).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    if pairs.count() > max_sent:
        links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
            "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
        sums = links.join(pairs, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("docs") * F.col("times")).alias("count_sum"))
        return rows.join(sums, "row", "left").select(
            "own.*", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
    table = pairs.orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "docs", "best")))

    def count(batch: pa.RecordBatch) -> list:
        known, docs, best = shared.value
        lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
        ends = np.cumsum(np.diff(lists.offsets.to_numpy()))
        at = np.searchsorted(known, lists.flatten().to_numpy())
        sums = [np.concatenate(([0], np.cumsum(v)))[np.concatenate(([0], ends))]
                for v in ((times * best[at], times * docs[at]) if len(at) else (at, at))]
        return [pa.array(np.diff(v).astype(np.int64)) for v in sums]

    return append_columns(rows.select("own", "pairs", "times"), "pairs", "n_best long, count_sum long",
                          count).select("own.*", "n_best", "count_sum")
