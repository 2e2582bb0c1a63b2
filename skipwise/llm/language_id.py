"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to four bytes long, with counts from
its training texts. A byte costs its code length in the longest context that has
seen it; every longer context on the way charges an escape. The statistics are
frozen after training, so the cost of each five-byte string is worked out once and
a text's code length is a sum of table lookups. The language that codes a text in
the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipwise.llm.arrow_columns import append_columns, bounded_slices, utf8_bytes

ORDER = 4
#: Stands before every text, so that its first bytes have full contexts too.
START = b"\n" * ORDER
UNDETERMINED = "und"
POSITIONS_AT_ONCE = 1 << 20


def byte_strings(data: np.ndarray, size: int) -> np.ndarray:
    """Each string of ``size`` bytes in ``data`` as a number, oldest byte highest."""
    out = np.zeros(len(data) - size + 1, np.uint64)
    for i in range(size):
        out = out << np.uint64(8) | data[i:len(data) - size + 1 + i]
    return out


@dataclass(frozen=True)
class PartialMatchModel:
    """Code lengths in bits: ``costs[n]`` for strings of n + 1 bytes, ``escapes[n]`` for contexts of n."""

    languages: list[str]
    strings: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits that each byte of ``data`` after the first ``ORDER`` costs in each language."""
        grams = byte_strings(data, ORDER + 1)
        total = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for order in range(ORDER, -1, -1):
            own = grams[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(self.strings[order], own), len(self.strings[order]) - 1)
            seen = self.strings[order][at] == own
            total[left[seen]] += self.costs[order][at[seen]]
            left, own = left[~seen], own[~seen] >> np.uint64(8)
            if not len(left):
                return total
            at = np.minimum(np.searchsorted(self.contexts[order], own), len(self.contexts[order]) - 1)
            known = self.contexts[order][at] == own
            total[left[known]] += self.escapes[order][at[known]]
        total[left] += 8
        return total


def build_model(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> PartialMatchModel:
    """Model from counts of strings of ``ORDER`` + 1 bytes by language number.

    A context that saw d different bytes in n places escapes with probability
    d / (n + d) and gives a byte seen k times k / (n + d).
    """
    strings, costs, contexts, escapes = [], [], [], []
    for order in range(ORDER + 1):
        own = gram & np.uint64((1 << 8 * (order + 1)) - 1)
        keys, at = np.unique(own, return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, (at, language), count)
        above, parent = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, kinds = (np.zeros((len(above), len(languages))) for _ in range(2))
        np.add.at(total, parent, seen)
        np.add.at(kinds, parent, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            found = -np.log2(seen / (total + kinds)[parent])
        if order:
            shorter = costs[-1][np.searchsorted(strings[-1], keys & np.uint64((1 << 8 * order) - 1))]
        else:
            shorter = 8.0
        strings.append(keys)
        costs.append(np.where(seen > 0, found, escape[parent] + shorter).astype(np.float32))
        contexts.append(above)
        escapes.append(escape.astype(np.float32))
    return PartialMatchModel(languages, strings, costs, contexts, escapes)


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          texts_per_language: int = 400) -> PartialMatchModel | None:
    """Model from about ``texts_per_language`` different texts of each language, taken whole.

    The sample bounds the model's size; which texts it takes depends on their
    content alone, and copies of a text count once. Null texts and languages are left out; None if nothing is left.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "text is not null and lang is not null")
    different = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    number = F.create_map(*(F.lit(x) for i, k in enumerate(languages) for x in (k, i)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in bounded_slices(batch, "text", POSITIONS_AT_ONCE):
                own = piece.column("language").to_numpy()
                for i in np.unique(own):
                    texts = [t for t, k in zip(utf8_bytes(piece.column("text")), own, strict=True) if k == i and t]
                    grams = [byte_strings(np.frombuffer(START + t, np.uint8), ORDER + 1) for t in texts]
                    if grams:
                        keys, n = np.unique(np.concatenate(grams), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keys), i, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                            ["language", "gram", "n"])

    sample = rows.where(draw < share[F.col("lang")]).select("text", number[F.col("lang")].alias("language")).distinct()
    counts = (sample.mapInArrow(count, "language int, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not counts.num_rows:
        return None
    return build_model(languages, counts.column("language").to_numpy(),
                       counts.column("gram").to_numpy().view(np.uint64), counts.column("n").to_numpy())


def text_code_lengths(model: PartialMatchModel, texts: list[bytes]) -> np.ndarray:
    """Bits of each whole text in each language."""
    total = np.zeros((len(texts), len(model.languages)))
    data = np.frombuffer(b"".join(START + t for t in texts), np.uint8)
    bounds = np.cumsum([0, *(len(t) + ORDER for t in texts)])
    for low in range(0, len(data) - ORDER, POSITIONS_AT_ONCE):
        high = min(low + POSITIONS_AT_ONCE, len(data) - ORDER)
        bits = model.code_lengths(data[low:high + ORDER])
        first, last = np.searchsorted(bounds, [low, high - 1], "right") - 1
        sums = np.concatenate((np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)))
        for i in range(first, last + 1):
            a, b = max(bounds[i], low) - low, min(bounds[i + 1] - ORDER, high) - low
            if b > a:
                total[i] += sums[b] - sums[a]
    return total


def predict_language(df: DataFrame, model: PartialMatchModel | None, text: str = "text") -> DataFrame:
    """``df`` with lang_pred and score, the winner's share of likelihood over the whole text.

    A text that is null or has no letter, or any text without a model, is
    ``und`` with score 0. Ties go to the language that sorts first.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> list:
        model, letters = shared.value, batch.column("_letters").to_pylist()
        texts = utf8_bytes(batch.column(text))
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = [i for i, has in enumerate(letters) if has and model]
        if rows:
            bits = text_code_lengths(model, [texts[i] for i in rows])
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            for i, b, s in zip(rows, best, share, strict=True):
                names[i], scores[i] = model.languages[b], float(s)
        return [names, scores]

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return append_columns(df.withColumn("_letters", letters), text, "lang_pred string, score double",
                          predict).drop("_letters")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents that are never learnt from; a null id is learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
