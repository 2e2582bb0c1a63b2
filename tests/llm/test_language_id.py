import math
import os
import random
from collections import Counter, defaultdict

import numpy as np

from skipwise.llm import language_id as lid
from skipwise.llm.queries import documents_language

# Sentences made up for the test.
TEXTS = {"en": ["the old river runs past the town", "they then thought of the other thing"],
         "de": ["der alte Fluß läuft an der Stadt vorbei", "dann dachten sie an das andere Ding"]}


def plain_code_length(texts, text):
    """Walks the contexts of every byte from the longest down."""
    counts = defaultdict(Counter)
    for t in texts:
        data = lid.START + t.encode()
        for i in range(4, len(data)):
            for n in range(5):
                counts[data[i - n:i]][data[i]] += 1
    bits, data = 0.0, lid.START + text.encode()
    for i in range(4, len(data)):
        for n in range(4, -1, -1):
            seen = counts.get(data[i - n:i])
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / total)
                break
            bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


def model_of(spark, texts):
    rows = [(t, lang) for lang, own in texts.items() for t in own]
    return lid.train(spark.createDataFrame([*rows, (None, "en"), ("lost", None)], "text string, lang string"))


def test_code_lengths_equal_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(lid, "POSITIONS_AT_ONCE", 13)
    model = model_of(spark, TEXTS)
    random.seed(1)
    texts = ["the river", "Stadt", "", "€!", "zzz the das", "x", "".join(random.choices("thedas ", k=90))]
    got = lid.text_code_lengths(model, [t.encode() for t in texts])
    want = [[plain_code_length(TEXTS[lang], t) for lang in model.languages] for t in texts]
    assert np.allclose(got, want, atol=1e-3)


def test_copies_of_a_text_count_once(spark):
    once = model_of(spark, TEXTS)
    copied = {lang: own + own[:1] * 700 for lang, own in TEXTS.items()}
    rows = [(t, lang) for lang, own in copied.items() for t in own]
    model = lid.train(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=2)
    texts = [t.encode() for own in TEXTS.values() for t in own]
    assert np.allclose(lid.text_code_lengths(model, texts), lid.text_code_lengths(once, texts))


def test_odd_rows(spark):
    model = model_of(spark, TEXTS)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 - 7!"), (4, "the other"), (None, "die alte Stadt")],
                                 "score long, text string")
    got = {r["text"]: (r["lang_pred"], r["score"]) for r in lid.predict_language(docs, model).collect()}
    assert got[None] == got[""] == got["12 - 7!"] == ("und", 0.0)
    assert got["the other"][0] == "en" and got["die alte Stadt"][0] == "de"
    assert all(0 <= s <= 1 for _, s in got.values())
    assert lid.train(docs.selectExpr("text", "cast(null as string) as lang")) is None
    assert lid.predict_language(docs, None).where("lang_pred = 'und'").count() == 5


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = documents_language(spark, folder).where("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0
