import re
from itertools import product

import pytest

from skipwise.llm import chat_repair as chat


def brute_force_cost(roles):
    """Cheapest repair over every choice of new role and of merging, with the turns that must be inserted."""
    best = float("inf")
    for new in product((1, 2, 3), repeat=len(roles)):
        for merged in product((False, True), repeat=len(roles)):
            state, cost = chat.START, 0.0
            for role, own, merge in zip(roles, new, merged, strict=True):
                cost += chat.GUESS if role is None else chat.RELABEL * (own != role)
                if merge:
                    cost += chat.MERGE if state == own else float("inf")
                    continue
                if own == chat.SYSTEM and state != chat.START:
                    cost = float("inf")  # no inserted turns make room for a late system turn
                    break
                while own not in chat.NEXT[state]:
                    state = chat.ASSISTANT if state == chat.USER else chat.USER
                    cost += chat.INSERT
                state = own
            while cost < best and state != chat.ASSISTANT:
                state = chat.ASSISTANT if state == chat.USER else chat.USER
                cost += chat.INSERT
            best = min(best, cost)
    return best


@pytest.mark.parametrize("size", [1, 2, 3])
def test_repairs_cost_no_more_than_brute_force(size):
    for roles in product((None, 1, 2, 3), repeat=size):
        costs = chat.segment_costs(list(roles))[:4]
        assert min(c + e for c, e in zip(costs, chat.ENDING, strict=True)) == brute_force_cost(roles)


def legal(text):
    roles = [part.split("\n")[0] for part in text.split("<|im_start|>")[1:]]
    body = roles[1:] if roles[0] == "system" else roles
    return body == ["user", "assistant"] * (len(body) // 2) and len(body) > 0


@pytest.mark.parametrize("segment", [2, 1024])
def test_conversations_become_legal_and_keep_their_texts(spark, monkeypatch, segment):
    monkeypatch.setattr(chat, "SEGMENT_TURNS", segment)
    # Chat turns made up for the test.
    talks = {1: "ua", 2: "uua", 3: "suau", 4: "a", 5: "aauasu?", 6: "s", 7: "ss?au" * 9, None: "ua"}
    names = {"u": " User", "a": "gpt", "s": "system", "?": None}
    rows = [(c, t, names[r], f"[{c}.{t}]<|im_end|>", 0) for c, talk in talks.items() for t, r in enumerate(talk)]
    rows += [(8, None, "user", None, 0), (8, 0, "user", "hello", 0), (8, 0, "user", "hello", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    got = chat.repair_conversations(turns).collect()
    assert len(got) == len(rows)
    for conv in [*talks, 8]:
        own = sorted((r for r in got if r["conv_id"] == conv), key=lambda r: (r["turn"] is None, r["turn"] or 0))
        text = "".join(r["rendered"] for r in own)
        assert legal(text) and text.endswith("<|im_end|>\n")
        if conv != 8:
            assert [text.count(f"[{conv}.{t}]< |im_end|>") for t in range(len(talks[conv]))] == [1] * len(talks[conv])
    by = {(r["conv_id"], r["turn"]): r["action"] for r in got}
    assert (by[2, 0], by[2, 1], by[1, 1]) == ("keep", "merge", "keep")
    assert chat.repair_conversations(turns.limit(0)).count() == 0


def test_segments_are_short_whatever_the_turn_numbers(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_TURNS", 8)
    sizes = spark.sparkContext.accumulator(0)
    repair = chat.repair

    def watched(roles, before, after):
        sizes.add(len(roles) > 8)
        return repair(roles, before, after)

    monkeypatch.setattr(chat, "repair", watched)
    # Chat turns made up for the test.
    rows = [(conv, turn, role, f"[{i}]") for conv, turn in ((None, 0), (1, None), (2, 3))
            for i, role in enumerate(["user", "assistant", "system"] * 30)]
    got = chat.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == len(rows)
    assert sizes.value == 0
    for conv in (None, 1, 2):
        parts = [r["rendered"] for r in got if r["conv_id"] == conv]
        assert sum(p.endswith("<|im_end|>\n") for p in parts) == 1
        assert sorted(re.findall(r"\[\d+\]", "".join(parts))) == sorted(f"[{i}]" for i in range(90))


def test_tied_turns_join_by_position(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "assistant", "an answer"), (1, 0, "Human", "a question"), (1, None, "gpt", "z"), (1, None, "user", "y"),
            (2, 3, "assistant", "a"), (2, 3, "system", "b"), (2, 3, "user", "c")]
    got = chat.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for conv, words in ((1, ["a question", "an answer", "y", "z"]), (2, ["b", "c", "a"])):
        own = sorted((r for r in got if r["conv_id"] == conv), key=lambda r: r["position"])
        assert all(r["action"] == "keep" and r["n_inserted"] == 0 for r in own)
        text = "".join(r["rendered"] for r in own)
        assert legal(text) and [part.split("\n")[1].removesuffix("<|im_end|>") for part in text.split("<|im_start|>")[1:]] == words


def test_parts_of_every_given_conversation_join_to_a_legal_one(spark):
    import os

    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "conversations.parquet"))
    whole = {}
    for row in sorted(chat.repair_conversations(turns).collect(), key=lambda r: r["position"]):
        whole[row["conv_id"]] = whole.get(row["conv_id"], "") + row["rendered"]
    assert all(map(legal, whole.values())) and len(whole) == turns.select("conv_id").distinct().count()
