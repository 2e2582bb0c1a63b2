"""Scores against a plain recursive Katz model whose probabilities are checked to add up to one."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skipwise.llm.katz_model import good_turing, katz_scores

START, END, UNKNOWN = "<start>", "<end>", "<unknown>"


class PlainKatz:
    """Probabilities from dictionaries, straight from the definition."""

    def __init__(self, texts, order):
        self.grams = {n: defaultdict(Counter) for n in range(1, order + 1)}
        for text in texts:
            tokens = [START] * (order - 1) + text.lower().split() + [END]
            for i in range(order - 1, len(tokens)):
                for n in self.grams:
                    self.grams[n][tuple(tokens[i - n + 1:i])][tokens[i]] += 1
        self.kept = {}
        for n, contexts in self.grams.items():
            sizes = Counter(c for counts in contexts.values() for c in counts.values())
            self.kept[n] = good_turing([sizes[r] for r in range(1, 7)])
        self.words = [*self.grams[1][()], UNKNOWN]

    def probability(self, history, word):
        n = len(history) + 1
        counts = self.grams[n][history]
        kept = {w: self.kept[n][c] if c < len(self.kept[n]) else c for w, c in counts.items()}
        total = sum(counts.values())
        if total == sum(kept.values()):
            total += 1
        if word in counts:
            return kept[word] / total
        left = 1 - sum(kept.values()) / total
        if n == 1:
            return left
        if not counts:
            return self.probability(history[1:], word)
        return left * self.probability(history[1:], word) / (1 - sum(self.probability(history[1:], w) for w in counts))

    def score(self, text, order):
        tokens = [START] * (order - 1) + text.lower().split() + [END]
        known = [t if t == START or t in self.grams[1][()] else UNKNOWN for t in tokens]
        return sum(math.log10(self.probability(tuple(known[i - order + 1:i]), known[i]))
                   for i in range(order - 1, len(tokens)))


def made_up_texts():
    """Invented sentences with frequent and rare words, so that every count from one to six occurs."""
    words = ["the"] * 9 + ["cat", "dog"] * 4 + ["runs", "sleeps", "and"] * 3 + [f"w{i}" for i in range(30)]
    return [" ".join(words[(i * i + 7 * j * (i % 5 + 1)) % len(words)] for j in range(4 + i % 9)) for i in range(60)]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_model_that_adds_up_to_one(spark, order):
    texts = made_up_texts()
    plain = PlainKatz(texts[:45], order)
    for history in list(plain.grams[order])[:40]:
        assert math.isclose(sum(plain.probability(history, w) for w in plain.words), 1, rel_tol=1e-9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = katz_scores(docs, F.col("doc_id") < 45, order=order, slice_bytes=300).collect()
    assert len(got) == len(texts)
    for row in got:
        assert math.isclose(row.score, plain.score(texts[row.doc_id], order), rel_tol=1e-9), row


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, " \t\n", 5), (None, "a b", 5), (4, "A b É a", 5), (5, "a b", 5), (6, "zz " * 3000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") < 6).collect()}
    assert [got[i].n_tokens for i in (1, 2, 3, None, 4, 5, 6)] == [1, 1, 1, 3, 4, 3, 3001]
    assert got[None].learnt is False and got[None].score == got[5].score  # a null condition isn't learnt from
    assert got[5].train_tokens == 10 and got[6].n_known == 1
    counts = Counter({"end": 5, "a": 2})
    assert math.isclose(got[1].base_score, math.log10((counts["end"] + 1) / (10 + 5 + 1)))
    assert got[1].score == got[2].score == got[3].score < 0


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = katz_scores(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert katz_scores(docs.limit(0), F.lit(True)).collect() == []
