"""Quality rules run as a short-circuit cascade.

Every text is measured once. Texts that pass the base limits go through the
rules in an order chosen from a sample: the rule that rejects most per second
comes first, and a text leaves at its first rejection. The order changes the
work, never the verdict, since a text is kept only if no rule rejects it.
"""

from __future__ import annotations

import re
import time
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipwise.llm.arrow_columns import append_columns, utf8_bytes

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# A word without an ASCII letter and without a byte of a longer character.
LETTERLESS_WORD = re.compile(rb"(?<![^\x20\x09-\x0D])[^A-Za-z\x80-\xFF\x20\x09-\x0D]+(?![^\x20\x09-\x0D])")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


@dataclass(frozen=True)
class Text:
    """One text with its words and measures, as the rules see it."""

    raw: bytes
    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def base_failed(self) -> bool:
        n = len(self.words)
        return n < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * n


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + n] ^ (ids[i:i + n] >> np.uint64(29)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:n] += repeated
    steps[window:window + n] -= repeated
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def measure(raw: bytes | None) -> Text:
    """Measures of a text; a null text has no words."""
    raw = raw or b""
    words = raw.split()  # for bytes: runs of anything but space and \t \n \v \f \r
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return Text(
        raw, words,
        word_chars=len(b"".join(words).translate(None, CONTINUATION_BYTES)),
        n_symbols=len(raw) - len(raw.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(words),
    )


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


def shouted(text: Text) -> bool:
    words = text.raw.decode("utf-8", "replace").split()
    return sum(w.isupper() for w in words if len(w) > 1) > 0.4 * len(words)


RULES = (
    Rule("symbols", lambda t: t.n_symbols > 0.1 * len(t.words)),
    Rule("word length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("repeated lines", lambda t: t.n_dup_lines > 0.5 * (t.raw.count(b"\n") + 1)),
    Rule("stutter", lambda t: sum(map(bytes.__eq__, t.words, t.words[1:])) > 0.2 * len(t.words)),
    Rule("exclamations", lambda t: t.raw.count(b"!!") > 0.1 * len(t.words)),
    Rule("words without letters", lambda t: len(LETTERLESS_WORD.findall(t.raw)) > 0.3 * len(t.words)),
    Rule("shouting", shouted),
    Rule("redundancy", lambda t: len(zlib.compress(t.raw, 1)) < 0.12 * len(t.raw)),
)


def cascade_order(patterns: dict[int, int], seconds: Sequence[float]) -> list[int]:
    """Rule numbers, most rejections per second first among the texts still left.

    ``patterns`` counts sampled texts by the set of rules that reject them, as
    bits; ``seconds`` is each rule's time over the sample.
    """
    left, order = dict(patterns), []
    while len(order) < len(seconds):
        rest = [i for i in range(len(seconds)) if i not in order]
        gain = {i: sum(n for bits, n in left.items() if bits >> i & 1) / max(seconds[i], 1e-9) for i in rest}
        best = max(rest, key=lambda i: (gain[i], -seconds[i]))
        order.append(best)
        left = {bits: n for bits, n in left.items() if not bits >> best & 1}
    return order


def plan_cascade(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                 sample_rows: int = 2000) -> list[Rule]:
    """Order the rules by what they reject and cost on about ``sample_rows`` texts.

    Only the order rests on the sample. An empty table keeps the given order.
    """
    rows = df.count()
    if not rows:
        return list(rules)

    def trial(batch):
        bits, spent = [], []
        for t in map(measure, utf8_bytes(batch.column(text))):
            found, costs = 0, []
            for i, rule in enumerate(rules if not t.base_failed else ()):
                began = time.perf_counter()
                found |= rule.rejects(t) << i
                costs.append(time.perf_counter() - began)
            bits.append(found)
            spent.append(costs or [0.0] * len(rules))
        return [bits, spent]

    sample = df.select(text).sample(min(1.0, sample_rows / rows), seed=7)
    tried = append_columns(sample, text, "bits long, spent array<double>", trial)
    found = tried.groupBy("bits").agg(
        F.count("*").alias("n"), *(F.sum(F.col("spent")[i]).alias(f"s{i}") for i in range(len(rules)))).collect()
    seconds = [sum(r[f"s{i}"] for r in found) for i in range(len(rules))]
    return [rules[i] for i in cascade_order({r["bits"]: r["n"] for r in found}, seconds)]


def judge_quality(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                  sample_rows: int = 2000) -> DataFrame:
    """``df`` with its measures, ``base_failed`` and ``kept`` for each row.

    A null or empty text has no words, so it fails the base limits and is not
    kept. Rows are judged one by one: repeated rows get equal verdicts.
    """
    ordered = plan_cascade(df, text, rules, sample_rows)

    def judge(batch):
        found = []
        for t in map(measure, utf8_bytes(batch.column(text))):
            failed = t.base_failed
            kept = not failed and not any(rule.rejects(t) for rule in ordered)
            found.append((len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, kept))
        return list(zip(*found, strict=True))

    return append_columns(df, text, f"{MEASURES}, kept boolean", judge)
