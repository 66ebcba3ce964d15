"""Chat records of several layouts, formatted and read back; all conversations are made up for the test."""

from __future__ import annotations

import hashlib
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from comptoir.llm import chats

RECORDS = [
    (1, {"messages": [{"role": "system", "content": "Be kind."}, {"role": "user", "content": "Hi <s>"}, {"role": "assistant", "content": "Hello"}], "id": 3}),
    (2, {"conversations": [{"from": "human", "value": "A?"}, {"from": "gpt", "value": "B."}, {"from": "tool", "value": None}]}),
    (3, {"instruction": "Add.", "input": "1 2", "output": "3", "text": "other"}),
    (4, {"system": "S", "prompt": "P", "response": ""}),
    (5, {"prompt": "P", "completion": "C"}),
    (6, {"role": None, "text": "alone", "extra": {"role": 1}}),
    (7, {"unknown": [1, 2]}),
    (8, [1]),
    (9, {"messages": []}),
]
TURNS = {
    1: [("system", "Be kind."), ("user", "Hi <s>"), ("assistant", "Hello")],
    2: [("user", "A?"), ("assistant", "B."), ("tool", "")],
    3: [("user", "Add.\n\n1 2"), ("assistant", "3")],
    4: [("system", "S"), ("user", "P"), ("assistant", "")],
    5: [("user", "P"), ("assistant", "C")],
    6: [("", "alone")],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(i, json.dumps(r), "x") for i, r in RECORDS] + [(10, None, "x"), (11, "no json", None)]
    return chats.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string, role string"), ["conv_id"]).cache()


def test_layouts_become_the_same_turns(turns):
    found = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.place or 0)):
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == TURNS | {i: [(None, None)] for i in (7, 8, 9, 10, 11)}


def test_fingerprints_tell_layouts_not_values(turns):
    one, two, other = ({"a": [{"b": 1}, {"c": 2}]}, {"a": [{"c": "x", "b": None}]}, {"a": {"b": 1, "c": 2}})
    prints = [chats.fingerprint(chats.field_paths(r)) for r in (one, two, other)]
    assert prints[0] == prints[1] != prints[2]


@pytest.mark.parametrize("piece_chars", [1, chats.PIECE_CHARS])
def test_formatted_conversations_are_read_back_whole(turns, piece_chars):
    formatted = chats.format_chats(turns, ["place"], piece_chars=piece_chars)
    assert formatted.count() == (len(TURNS) if piece_chars > 1 else sum(map(len, TURNS.values())))
    found = {r.conv_id: r for r in chats.conversation_digests(formatted).collect()}
    assert found.keys() == TURNS.keys()
    for conv_id, expected in TURNS.items():
        learnt = "".join(text for role, text in expected if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in expected).encode()).hexdigest()
        assert found[conv_id][1:5] == (len(expected), digest, len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_empty_tables_have_no_conversations(spark):
    none = chats.canonical_turns(spark.createDataFrame([], "conv_id long, record string"), ["conv_id"])
    assert chats.conversation_digests(chats.format_chats(none, ["place"])).collect() == []


PARTS = st.lists(st.sampled_from([*chats.CHAT.controls, "<", "[", "\\", "\\\\", "|im_end|>", "s>", "/INST]", "\n", "n", "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(PARTS, PARTS), max_size=4))
def test_no_text_can_pass_for_a_mark(turns):
    written = "".join(chats.CHAT.write(role, text)[0] for role, text in turns)
    assert list(chats.CHAT.read(written)) == turns
    for _, text in turns:
        escaped = chats.CHAT.escape(text)
        assert chats.CHAT.unescape(escaped) == text and not any(c in escaped for c in chats.CHAT.controls)
