"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Each text becomes a 64-bit fingerprint. Distinct fingerprints meet in groups
that agree on two of five bit blocks, where any two within three bits must meet.
Inside a group the fingerprints lie vertically: one row of machine words per bit,
so a few bitwise operations update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipwise.llm.arrow_columns import append_columns, utf8_bytes
from skipwise.llm.components import connected_components
from skipwise.session import shared_dir

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BITS = 64
TILE = 1024
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles, repeats included; 0 if there is no word."""
    words = (text or b"").lower().split()  # for bytes: A-Z only; runs of anything but ASCII white space
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row p holds bit p of every fingerprint, 64 to a word, padded with copies of the first."""
    padded = np.concatenate((prints, np.repeat(prints[:1], -len(prints) % BITS)))
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def within_radius(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) with at most ``radius`` bits between left[i] and right[j].

    Counters are bit-sliced too and start so that they overflow just beyond the
    radius; a row of comparisons is abandoned once all of it has overflowed.
    """
    planes = bit_planes(right)
    rows, size = np.arange(len(left)), radius.bit_length()
    start = (1 << size) - 1 - radius
    counters = [np.full((len(left), planes.shape[1]), ONES if start >> i & 1 else 0, np.uint64) for i in range(size)]
    over = np.zeros((len(left), planes.shape[1]), np.uint64)
    for p in range(BITS):
        own = (np.uint64(0) - (left[rows] >> np.uint64(p) & np.uint64(1)))[:, None]
        carry = planes[p] ^ own
        for i in range(size):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over |= carry
        if p % 8 == 7:
            live = (over != ONES).any(axis=1)
            if not live.all():
                rows, over, counters = rows[live], over[live], [c[live] for c in counters]
            if not len(rows):
                break
    near = np.unpackbits(np.ascontiguousarray(~over).view(np.uint8), axis=1, bitorder="little")[:, :len(right)]
    i, j = np.nonzero(near)
    return rows[i], j


class Forest:
    """Disjoint sets over 0..n-1 whose root is their smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.root, a, b)
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up


def linked_groups(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Root of each row after linking rows within ``radius`` that share a key; ``keys`` are sorted.

    Rows are compared in tiles, each with itself and with later tiles as long as
    they continue its last key, so no two rows of a key are missed.
    """
    forest = Forest(len(keys))
    for a in range(0, len(keys), TILE):
        left = prints[a:a + TILE]
        b = a
        while b < len(keys) and (b == a or keys[b] == keys[min(a + TILE, len(keys)) - 1]):
            i, j = within_radius(left, prints[b:b + TILE], radius)
            forest.link(i + a, j + b)
            b += TILE
    return forest.root


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints lie within ``radius`` bits.

    ``prints`` (id, fingerprint) holds each fingerprint once. A chain of links
    stands for a group, so a group of n ids gives fewer than n links per block key.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << hi - lo) - 1)
             for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = [F.xxhash64(F.lit(a), F.lit(b), parts[a], parts[b]) for a, b in combinations(range(blocks), 2)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
        if columns:
            key, node, value = map(np.concatenate, zip(*columns, strict=True))
            root = linked_groups(key, value.view(np.uint64), radius)
            tied = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    return (prints.select(F.explode(F.array(*keys)).alias("key"), "id", "fingerprint")
            .repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(search, "a long, b long"))


def simhash_components(df: DataFrame, doc_id: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``df``.

    component_id is the smallest doc_id that chains of links within ``radius``
    bits reach. Texts without a word, null ones included, share fingerprint 0.
    Rows that repeat a doc_id count as one document. A null doc_id gets the
    component of its fingerprint, and null if no other document has it.
    """
    shared_dir(df.sparkSession)
    source = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = append_columns(source, "text", "fingerprint long", lambda batch: [
        np.array([fingerprint(t) for t in utf8_bytes(batch.column("text"))], np.uint64).view(np.int64)])
    prints = prints.select("doc_id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    # One id may carry several fingerprints only where rows with different texts repeat it.
    joined = connected_components(fingerprint_links(distinct.where("id is not null"), radius))
    classes = distinct.join(joined, distinct["id"] == joined["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_component(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           radius: int = RADIUS) -> DataFrame:
    """``df`` without documents whose component holds a smaller doc_id; rows without an id stay."""
    found = simhash_components(df, doc_id, text, radius)
    extra = found.where("doc_id > component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return df.join(extra, doc_id, "left_anti")
