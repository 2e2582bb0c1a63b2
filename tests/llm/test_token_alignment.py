"""Alignment against a plain walk over both token lists, with the tokenizers' own libraries."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from skipwise.llm import token_alignment
from skipwise.llm.arrow_columns import append_columns
from skipwise.llm.queries import BYTE_LEVEL_TOKENIZER, PIECE_MODEL, piece_model
from skipwise.llm.token_alignment import ByteLevelIds, align_tokens, common_ends, with_link_counts

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made up to hold special tokens' strings, the space mark, long runs and characters of many bytes.
TEXTS = ["Hello there, world", "<|endoftext|> and </s>", "a▁b", "", None, "   \n\n  x ", "été naïve — 東京 👩‍👩‍👧", "x" * 5000,
         " " * 12_000 + "end", "Hello there, world", "don't we'll 1234567 !!!???", "\x00\x01\r\n", "internationalisation " * 40]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(FOLDER, BYTE_LEVEL_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def plain_groups(text, a_side, b_side):
    """Groups as (A ids, B ids), cut where both have covered the same number of bytes."""
    if not text or "▁" in text:
        return []
    a, b = a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)
    shown = ByteLevel()  # only used to make sure that the tokens give the text back
    assert "".join(shown.decode([a_side.id_to_token(i) for i in a])) == f" {text}"
    alphabet = [len(a_side.id_to_token(i)) for i in a]  # a byte is one character there
    pieces = [1 if b_side.IsByte(i) else len(b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    ends_a, ends_b = np.cumsum(alphabet).tolist(), np.cumsum(pieces).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:to_i], b[j:to_j]))
        i, j = to_i, to_j
    return groups


@pytest.mark.parametrize("max_sent", [1000_000, 0])
def test_equals_a_plain_walk(spark, definition, max_sent, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 50)
    a_side = Tokenizer.from_str(definition)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_MODEL))
    plain = [plain_groups(t, a_side, b_side) for t in TEXTS]
    linked = [[(a, b) for ga, gb in groups for a in ga for b in gb] for groups in plain]
    docs = Counter(pair for links in linked for pair in set(links))
    best = {a: max(n for (other, _), n in docs.items() if other == a) for a, _ in docs}
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    got = {r.doc_id: r for r in with_link_counts(align_tokens(frame, definition, piece_model()), max_sent).collect()}
    assert len(got) == len(TEXTS)
    for i, (groups, links) in enumerate(zip(plain, linked, strict=True)):
        row = got[i]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), TEXTS[i]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(docs[p] == best[p[0]] for p in links)
        assert row.count_sum == sum(docs[p] for p in links)


def test_no_rows(spark, definition):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(align_tokens(frame, definition, piece_model())).collect() == []


ENDS = st.sets(st.integers(1, 400), max_size=120)


@settings(max_examples=200, deadline=None)
@given(ENDS, ENDS)
def test_common_ends_are_the_intersection(a, b):
    a, b = (np.array(sorted(x | {401})) for x in (a, b))
    at_a, at_b = common_ends(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_fast_ids_equal_the_tokenizers_own(definition):
    side = ByteLevelIds(definition)
    assert side.fast is not None
    for text in filter(None, TEXTS):
        assert side.encode(text).tolist() == side.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_are_taken_in_small_slices(spark):
    frame = spark.range(0, 10, 1, 1).selectExpr("id", "repeat('x', 100) AS text")
    sizes = append_columns(frame, "text", "n long", lambda batch: [[batch.num_rows] * batch.num_rows], 250)
    assert [r.n for r in sizes.collect()] == [2] * 10
