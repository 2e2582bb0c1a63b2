import random

from skipwise.llm import quality_cascade as quality


def plain_repeated_words(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)})


def test_repeated_words_equal_brute_force():
    random.seed(2)
    for size in (0, 7, 8, 9, 30, 200):
        for letters in (b"a", b"ab", b"abcdefgh"):
            words = [bytes([random.choice(letters)]) for _ in range(size)]
            assert quality.repeated_words(words) == plain_repeated_words(words)


def test_measures_of_odd_texts():
    t = quality.measure("é #a b\n\n é\nx\n é\nx\n".encode())
    assert (len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines) == (6, 9, 1, 2)
    assert quality.measure(None) == quality.measure(b"")


def test_cascade_order_counts_only_texts_still_left():
    # Rule 0 rejects 10 texts, rule 1 nine of the same, rule 2 four others.
    assert quality.cascade_order({0b011: 9, 0b001: 1, 0b100: 4, 0: 50}, [1.0, 1.0, 1.0]) == [0, 2, 1]
    assert quality.cascade_order({0b001: 10, 0b010: 9}, [10.0, 1.0]) == [1, 0]


def test_verdicts_do_not_depend_on_the_order(spark):
    # Texts made up for the test.
    random.seed(3)
    clean = " ".join(random.choice("the river runs past old stone houses and quiet green fields".split())
                     + random.choice("abcdefgh") for _ in range(60))
    texts = [clean, clean.replace(" ", "### "), clean.upper(), "too short", None, "",
             " ".join(w for w in clean.split() for _ in range(3)), clean.replace(" ", " | "), clean]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    want = [True, False, False, False, False, False, False, False, True]
    for rules in (quality.RULES, quality.RULES[::-1]):
        got = quality.judge_quality(docs, rules=rules).orderBy("doc_id").collect()
        assert [r["kept"] for r in got] == want
    assert quality.judge_quality(docs.limit(0)).count() == 0
