"""Exact removal of long repeated byte strings with blockwise suffix arrays.

A string of ``MATCH`` bytes is repeated if it also starts earlier: in a document
with a smaller id, or further up in the same one. Three steps find all of them:

1. Every window of ``MATCH`` bytes picks an anchor, the 24-byte gram with the
   smallest hash inside it. Equal windows pick equal grams, so windows whose gram
   occurs once in the corpus are settled without moving any text.
2. Windows that share an anchor form one block of text. Blocks are dealt out by
   gram, so equal windows meet in one task.
3. Each task sorts the suffixes of its blocks, one bucket at a time. Suffixes that
   agree on their first bytes are ordered by the ranks of a difference-cover
   sample: for any two positions, some short shift moves both into the sample.
   Equal windows end up side by side, and all but the earliest are removed.

Text around a very frequent gram would not fit in one task. Its blocks are dealt out
by their whole text instead, which settles copies of a block, and the windows of the
blocks left are then dealt out and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipwise.llm.arrow_columns import append_columns, bounded_slices, utf8_bytes

MATCH = 100
GRAM = 24
GRAM_BITS = 48
STARTS_AT_ONCE = 1 << 20
#: Low bits of a hash that give way to a position; the same in every piece, so that equal windows choose alike.
POSITION_BITS = 21
BLOCK_TEXT_BYTES = 4 << 20
#: A gram with more runs is crowded. A block is shorter than two windows, so other grams have less than BLOCK_TEXT_BYTES.
CROWD_RUNS = BLOCK_TEXT_BYTES // (2 * MATCH)
CROWDED = 1 << GRAM_BITS
BLOCKS_OPENED_AT_ONCE = 512
BUCKET_SUFFIXES = 1 << 19
#: Every difference modulo 13 is a difference of two members.
PERIOD, COVER = 13, (0, 1, 3, 9)
SHIFT = np.array([[next(d for d in range(PERIOD) if {(i + d) % PERIOD, (j + d) % PERIOD} <= set(COVER))
                   for j in range(PERIOD)] for i in range(PERIOD)])
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
#: run packs a start and its number of windows, which is below 1 << RUN_BITS.
RUN, RUN_BITS = "doc_id long, gram long, run long", 7


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, from hashes of 8 bytes built by doubling."""
    h, width = BYTE_VALUES[data], 1
    while width < 8:
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + (h[width:] ^ (h[width:] >> np.uint64(31)))
        width *= 2
    parts, h = h, np.uint64(0)
    for at in range(0, GRAM, 8):
        own = parts[at:len(parts) - GRAM + 8 + at]
        h = (h ^ own ^ (own >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the anchor of each window: its first gram of the smallest hash."""
    grams = gram_hashes(data)
    at = np.uint64(POSITION_BITS)
    least = grams >> at << at | np.arange(len(grams), dtype=np.uint64)
    width, want = 1, MATCH - GRAM + 1
    while 2 * width <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < want:
        least = np.minimum(least[:width - want], least[want - width:])
    position = (least & ((np.uint64(1) << at) - np.uint64(1))).astype(np.int64)
    return position, grams[position]


def anchor_runs(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor, as (text number, start, windows, gram) arrays.

    Text i is data[bounds[i]:bounds[i + 1]]; windows don't cross texts. A long
    text is taken a piece at a time; a run cut there gives two runs.
    """
    for low in range(0, len(data) - MATCH + 1, STARTS_AT_ONCE):
        part = data[low:low + STARTS_AT_ONCE + MATCH - 1]
        position, gram = anchors(part)
        count = len(position)
        ends = bounds[1:][(bounds[1:] > low) & (bounds[1:] < low + count + MATCH)] - low
        steps = np.zeros(count + 1, np.int64)
        np.add.at(steps, np.clip(ends - MATCH + 1, 0, count), 1)
        np.add.at(steps, np.minimum(ends, count), -1)
        inside = np.cumsum(steps[:-1]) == 0
        first = inside.copy()
        first[1:] &= (position[1:] != position[:-1]) | ~inside[:-1]
        start = np.flatnonzero(first)
        if len(start):
            size = np.add.reduceat(inside, start, dtype=np.int64)
            text = np.searchsorted(bounds, start + low, "right") - 1
            yield text, start + low - bounds[text], size, gram[start]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in bounded_slices(batch, "text"):
            texts = [t or b"" for t in utf8_bytes(piece.column("text"))]
            bounds = np.cumsum([0, *map(len, texts)])
            for text, start, size, gram in anchor_runs(np.frombuffer(b"".join(texts), np.uint8), bounds):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(text)),
                     pa.array((gram >> np.uint64(64 - GRAM_BITS)).view(np.int64)), pa.array(start << RUN_BITS | size)],
                    ["doc_id", "gram", "run"])


def _recurring(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Rows whose gram another row has too; rows arrive sorted by gram.

    Grams of more than ``crowd`` rows get the bit ``CROWDED``. No more than that
    many rows of a gram are held until its size is known.
    """
    def marked(batch, count):
        gram = batch.column("gram").to_numpy() | np.where(count > crowd, CROWDED, 0)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(gram), batch.column("run")], ["doc_id", "gram", "run"]).filter(pa.array(count > 1))

    held, passing, passed = None, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        gram = batch.column("gram").to_numpy()
        first = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
        size = np.diff(np.append(first, len(gram)))
        count = size.copy()
        if gram[0] == passing:
            count[0] += passed
        if count[-1] > crowd:
            end, held, passing, passed = len(gram), None, gram[-1], count[-1]
        else:
            end, passing = first[-1], None
            held = batch.slice(end)
        yield marked(batch.slice(0, end), np.repeat(count, size)[:end])
    if held is not None:
        yield marked(held, np.full(held.num_rows, held.num_rows))


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under each recurring run; a hash of it takes the place of a crowded gram."""
    for batch in batches:
        for piece in bounded_slices(batch, "text"):
            runs = piece.column("_runs")
            flat = runs.flatten()
            if not len(flat):
                continue
            owner = pa.compute.list_parent_indices(runs)
            texts = utf8_bytes(piece.column("text"))
            run = flat.field("run").to_numpy()
            start, size = run >> RUN_BITS, run & (1 << RUN_BITS) - 1
            blocks = [texts[i][a:b] for i, a, b in
                      zip(owner.to_pylist(), start.tolist(), (start + size + MATCH - 1).tolist(), strict=True)]
            gram = flat.field("gram").to_numpy().copy()
            for i in np.flatnonzero(gram & CROWDED).tolist():
                gram[i] = CROWDED | xxhash.xxh64_intdigest(blocks[i]) >> 64 - GRAM_BITS
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(owner), pa.array(gram), pa.array(start), pa.array(blocks, pa.binary())],
                ["doc_id", "gram", "start", "block"])


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate((data, np.zeros(2 * MATCH + 16, np.uint8))).astype(np.uint64)
    words, width = padded, 1
    while width < 8:
        words = words[:-width] << np.uint64(8 * width) | words[width:]
        width *= 2
    return words


def cover_ranks(words: np.ndarray, size: int) -> np.ndarray:
    """Rank of each sample position by at least ``MATCH`` bytes from there on; 0 elsewhere.

    A sample position stays in the sample when a multiple of the period is added,
    so ranks of doubled depth come from pairs of ranks.
    """
    ranks = np.zeros(len(words) + MATCH, np.uint64)
    sample = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    order = np.lexsort((words[sample + 8], words[sample]))
    first, second = words[sample[order]], words[sample[order] + 8]
    changes = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    ranks[sample[order]] = np.concatenate(([1], np.cumsum(changes, dtype=np.uint64) + np.uint64(1)))
    depth, step = 16, PERIOD
    while depth < MATCH:
        keys = ranks[sample] << np.uint64(32) | ranks[sample + step]
        ranks[sample] = np.unique(keys, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        depth, step = depth + step, 2 * step
    return ranks


def sort_bucket(bucket: np.ndarray, words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first ``MATCH`` bytes at least.

    The first 16 bytes are compared directly. Where they tie, every suffix is
    compared with the middle one of its group by cover ranks, which splits the
    group into smaller, equal and larger ones, until no group is left to split.
    """
    bucket = bucket[np.lexsort((words[bucket + 8], words[bucket]))]
    same = (words[bucket[1:]] == words[bucket[:-1]]) & (words[bucket[1:] + 8] == words[bucket[:-1] + 8])
    group = np.concatenate(([0], np.cumsum(~same)))
    place = np.arange(len(bucket))
    while len(place):
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        count = np.diff(np.append(first, len(group)))
        own = bucket[place]
        pivot = np.repeat(own[first + count // 2], count)
        shift = SHIFT[own % PERIOD, pivot % PERIOD]
        side = 1 + np.sign(ranks[own + shift].astype(np.int64) - ranks[pivot + shift].astype(np.int64))
        split = 3 * np.repeat(np.arange(len(first)), count) + side
        order = np.argsort(split, kind="stable")
        bucket[place] = own[order]
        split = split[order]
        open_ = (split % 3 != 1) & (np.bincount(split)[split] > 1)
        place, group = place[open_], split[open_]
    return bucket


def repeated_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Those of ``starts`` whose window of ``MATCH`` bytes also begins at a smaller one."""
    words = leading_words(data)
    ranks = cover_ranks(words, len(data) + MATCH)
    lead = words[starts]
    cuts = np.sort(lead)[BUCKET_SUFFIXES::BUCKET_SUFFIXES]
    found = [starts[:0]]
    number = np.searchsorted(cuts, lead, "right")
    for i in range(len(cuts) + 1):
        bucket = sort_bucket(starts[number == i], words, ranks)
        if len(bucket) < 2:
            continue
        equal = np.ones(len(bucket) - 1, bool)
        for at in [*range(0, MATCH - 8, 8), MATCH - 8]:
            still = np.flatnonzero(equal)
            equal[still] = words[bucket[still] + at] == words[bucket[still + 1] + at]
        first = np.flatnonzero(np.concatenate(([True], ~equal)))
        earliest = np.repeat(np.minimum.reduceat(bucket, first), np.diff(np.append(first, len(bucket))))
        found.append(bucket[bucket != earliest])
    return np.sort(np.concatenate(found))


def _repeats_among(blocks: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Runs of repeated windows among distinct blocks (doc_id, start, text)."""
    blocks.sort(key=lambda b: b[:2])  # the place in the joined text then tells which window is earlier
    sizes = np.array([len(b[2]) for b in blocks])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"".join(b[2] for b in blocks), np.uint8)
    steps = np.zeros(len(data) + 1, np.int8)
    steps[bounds[:-1]] = 1
    steps[bounds[1:] - MATCH + 1] -= 1
    again = repeated_windows(data, np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8)))
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(again)), bool), np.diff(again) > 1)))
    block = np.searchsorted(bounds, again[first], "right") - 1
    doc_id, start = (np.array([b[i] for b in blocks], np.int64) for i in (0, 1))
    return _runs(doc_id[block], start[block] + again[first] - bounds[block], np.diff(np.append(first, len(again))))


def _runs(doc_id, start, size, window=None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
         pa.nulls(len(size), pa.binary()) if window is None else pa.array(window, pa.binary())],
        ["doc_id", "start", "size", "window"])


def _windows(blocks: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Each window of the blocks (doc_id, start, text) with its bytes, still to be compared."""
    found = [(doc, start + i, 1, text[i:i + MATCH]) for doc, start, text in blocks for i in range(len(text) - MATCH + 1)]
    return _runs(*zip(*found, strict=True))


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows; blocks arrive sorted by gram, text, doc_id and start.

    Copies of a block follow its earliest one and are settled as they pass, so
    only distinct blocks are held, up to twice ``BLOCK_TEXT_BYTES``. Distinct
    blocks of crowded grams are not held but given out window by window.
    """
    held, held_bytes, opened, gram, text, origin = [], 0, [], None, None, None
    for batch in batches:
        copies = []
        for doc, key, start, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key == gram and block == text:
                if (doc, start) != origin:
                    copies.append((doc, start, len(block) - MATCH + 1))
                continue
            if key != gram and held_bytes > BLOCK_TEXT_BYTES:
                yield _repeats_among(held)
                held, held_bytes = [], 0
            gram, text, origin = key, block, (doc, start)
            if key & CROWDED:
                opened.append((doc, start, block))
                if len(opened) == BLOCKS_OPENED_AT_ONCE:
                    yield _windows(opened)
                    opened = []
                continue
            held.append((doc, start, block))
            held_bytes += len(block)
        if copies:
            yield _runs(*zip(*copies, strict=True))
    if held:
        yield _repeats_among(held)
    if opened:
        yield _windows(opened)


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs without bytes as they are, and all windows but the earliest of equal ones.

    Rows arrive sorted by window, doc_id and start.
    """
    origin = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if origin is not None:
            batch = pa.Table.from_batches([origin, batch]).combine_chunks().to_batches()[0]
        doc_id, start, _, window = batch.columns
        doc_id, start, settled = doc_id.to_numpy(), start.to_numpy(), window.is_null().to_numpy(zero_copy_only=False)
        first = np.ones(len(start), bool)
        first[1:] = pa.compute.not_equal(window[1:], window[:-1]).fill_null(True).to_numpy(zero_copy_only=False)
        earliest = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        later = (doc_id != doc_id[earliest]) | (start != start[earliest])
        yield batch.select(["doc_id", "start", "size"]).filter(pa.array(settled | later))
        origin = None if settled[-1] else batch.slice(earliest[-1], 1)


def repeated_runs(df: DataFrame) -> DataFrame:
    """Runs (doc_id, start, size) of windows in ``df`` (doc_id, text, ...) that also start earlier."""
    runs = df.select("doc_id", "text").where("doc_id is not null").mapInArrow(_find_runs, RUN)
    shared = runs.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        partial(_recurring, crowd=CROWD_RUNS), RUN)
    by_text = shared.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "run")).alias("_runs"))
    blocks = df.join(by_text, "doc_id", "left").mapInArrow(
        _cut_blocks, "doc_id long, gram long, start long, block binary")
    found = (blocks.repartition("gram").sortWithinPartitions("gram", "block", "doc_id", "start")
             .mapInArrow(_find_repeats, "doc_id long, start long, size long, window binary"))
    spread = F.when(F.col("window").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.xxhash64("window"))
    return (found.repartition(spread).sortWithinPartitions("window", "doc_id", "start")
            .mapInArrow(_later_windows, "doc_id long, start long, size long"))


def cut_text(text: bytes | None, runs: list[dict] | None) -> tuple[bytes, str, int, int, int]:
    """Remaining bytes, the text they hold, size, removed bytes and number of maximal removed spans."""
    text, kept, spans, end = text or b"", [], 0, -1
    for start, stop in sorted((r["start"], r["start"] + r["size"] + MATCH - 1) for r in runs or ()):
        if start > end:
            kept.append(text[max(end, 0):start])
            spans += 1
        end = max(end, stop)
    kept.append(text[max(end, 0):])
    left = b"".join(kept)
    return left, left.decode("utf-8", "ignore"), len(text), len(text) - len(left), spans


def remove_repeats(df: DataFrame) -> DataFrame:
    """``df`` (doc_id, text, ...) with kept_bytes, kept_text, n_bytes, n_removed and n_spans.

    Each byte covered by a repeated string of ``MATCH`` bytes is left out of
    kept_bytes; strings are judged on the given texts, not on what is left.
    kept_text is the same without characters of which only a part is left. A
    null text counts as empty. Rows without a doc_id are neither compared nor cut,
    and rows that repeat a doc_id and text count as one document. ``df`` may have
    any other columns but _runs and _repeats.
    """
    found = repeated_runs(df).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("_repeats"))
    return append_columns(
        df.join(found, "doc_id", "left"), "text", "kept_bytes binary, kept_text string, n_bytes long, n_removed long, n_spans long",
        lambda batch: list(zip(*map(cut_text, utf8_bytes(batch.column("text")), batch.column("_repeats").to_pylist()),
                               strict=True))).drop("_repeats")
