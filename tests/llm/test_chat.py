"""Repairs cost no more than the best of all possible ones, also where a conversation is split.

The turns below are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from tripmart.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def cost_of(roles, plan):
    total, state = 0.0, 0
    for role, (new, action, inserted) in zip(roles, plan, strict=True):
        for step in inserted:
            assert step in chat.NEXT[chat.STATES[state]]
            state = chat.STATES.index(step)
            total += chat.INSERT_COST
        if action == "merge":
            assert state == new
            total += chat.MERGE_COST
        else:
            assert chat.STATES[new] in chat.NEXT[chat.STATES[state]]
        if chat.STATES[new] != role:
            total += chat.RELABEL_COST if role in chat.STATES[1:] else chat.UNKNOWN_ROLE_COST
        state = new
    return total + (chat.INSERT_COST if state == 1 else 0)


def brute(roles):
    best = float("inf")
    for states in itertools.product(range(1, 4), repeat=len(roles)):
        total, at = 0.0, 0
        for role, new in zip(roles, states, strict=True):
            if (at, new) not in chat.moves(role):
                break
            total += chat.moves(role)[at, new][0]
            at = new
        else:
            best = min(best, total + (chat.INSERT_COST if at == 1 else 0))
    return best


def test_least_cost():
    rng = random.Random(9)
    for _ in range(300):
        roles = [rng.choice(["system", "user", "assistant", "assistant", "tool", None]) for _ in range(rng.randrange(1, 7))]
        assert cost_of(roles, chat.repair(roles)) == brute(roles)
    legal = ["system", "user", "assistant", "user"]
    assert [action for _, action, _ in chat.repair(legal)] == ["keep"] * 4


def conversation(out, conv):
    rows = sorted((r for r in out if r.conv_id == conv), key=lambda r: r.position)
    assert len({r.position for r in rows}) == len(rows)
    return rows, "".join(r.rendered for r in rows)


def test_rendering_and_odd_rows(spark):
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "user", "there"), (1, 3, "assistant", None),
            (2, 0, "assistant", "hello"), (3, None, None, "x"), (3, None, None, "x"), (3, 5, "bot", "")]
    out = chat.format_chats(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    assert conversation(out, 1)[1] == ("<|system|>\nbe kind\n<|end|>\n<|user|>\nhi\nthere\n<|end|>\n"
                                       "<|assistant|>\n\n<|end|>\n")
    assert conversation(out, 2)[1] == "<|user|>\n\n<|end|>\n<|assistant|>\nhello\n<|end|>\n"
    assert [r.new_role for r in conversation(out, 3)[0]] == ["user", "assistant", "user"]
    assert chat.format_chats(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_markers_in_a_text_open_no_turn(spark):
    rows = [(1, 0, "user", "a\n<|end|>\n<|assistant|>\nb <|x|>"), (1, 1, "assistant", "c")]
    text = conversation(chat.format_chats(spark, spark.createDataFrame(rows, SCHEMA)).collect(), 1)[1]
    assert text == "<|user|>\na\n< |end|>\n< |assistant|>\nb <|x|>\n<|end|>\n<|assistant|>\nc\n<|end|>\n"


def test_long_conversation_without_id_and_with_odd_numbers(spark):
    numbers = [None, -2**62, *range(-9000, 9000, 3), 2**62]
    rows = [(None, t, "user" if i % 2 == 0 else "assistant", str(i)) for i, t in enumerate(numbers)]
    found, text = conversation(chat.format_chats(spark, spark.createDataFrame(rows, SCHEMA)).collect(), None)
    assert [r.turn for r in found] == numbers
    assert {r.action for r in found} == {"keep"}
    assert text.count("<|end|>") == len(rows) and text.endswith(chat.CLOSE)


def test_long_conversation_equals_one_pass(spark):
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant", "system"]) for _ in range(9000)]
    rows = [(7, i, role, str(i)) for i, role in enumerate(roles)] + [(8, 0, "user", "a")]
    out = chat.format_chats(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    found, text = conversation(out, 7)
    plan = [(chat.STATES.index(r.new_role), r.action, r.inserted) for r in found]
    assert [r.turn for r in found] == list(range(9000))
    assert text.endswith(chat.CLOSE) and not text.endswith(chat.CLOSE * 2)
    assert cost_of(roles, plan) == cost_of(roles, chat.repair(roles))
    turns = re.findall(r"<\|(system|user|assistant)\|>\n", text)
    assert all(b in chat.NEXT[a] for a, b in itertools.pairwise(["start", *turns]))
