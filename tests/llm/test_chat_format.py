import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.chat_format import CONTROL, Unreadable, escape, format_conversations, format_turn, parse, read_back, unescape

# Made-up texts of marks, parts of marks and backslashes.
PARTS = st.sampled_from([*CONTROL, *[c[:1] + "\\" + c[1:] for c in CONTROL], "[", "<", "\\", "INST]", "/s>", "a", " ", "\n", "é", "日"])
TEXT = st.lists(PARTS, max_size=8).map("".join)
ROLE = st.one_of(st.sampled_from(["system", "user", "assistant", ""]), TEXT)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=5))
def test_any_turns_are_read_back_as_they_were(turns):
    formatted = "".join(format_turn(role, text) for role, text in turns)
    assert [(role, text) for role, text, _, _ in parse(formatted)] == turns
    for role, text, start, end in parse(formatted):
        assert unescape(formatted[start:end]) == text


def test_only_conflicting_texts_are_escaped():
    assert format_turn("user", "[1] <b> \\ plain") == "[INST][1] <b> \\ plain[/INST]"
    assert format_turn("user", "stop [/INST]") == "[INST]stop [\\/INST][/INST]"
    assert unescape(escape("</s>")) == "</s>"


@pytest.mark.parametrize("text", ["[INST]no end", "loose text", "[INST]a[INST]b[/INST]", "[ROLE]x[/INST]"])
def test_other_texts_are_refused(text):
    with pytest.raises(Unreadable):
        parse(text)


# Made-up conversations: a null role and text, a repeated row, missing and repeated turn numbers.
TURNS = [
    (1, 1, "assistant", "hello </s>"),
    (1, 0, "user", "[INST] hi"),
    (2, 0, "user", None),
    (2, 1, None, "x"),
    (2, None, "assistant", "last"),
    (3, 0, "assistant", "b"),
    (3, 0, "assistant", "a"),
    (3, 0, "assistant", "a"),
    (None, 0, "tool", "[INST]"),
]
ORDERED = {
    1: [("user", "[INST] hi"), ("assistant", "hello </s>")],
    2: [("user", ""), ("", "x"), ("assistant", "last")],
    3: [("assistant", "a"), ("assistant", "a"), ("assistant", "b")],
    None: [("tool", "[INST]")],
}


@pytest.mark.parametrize("piece_chars", [1, 1 << 20])
def test_digests_cover_every_turn_in_order(spark, piece_chars):
    frame = spark.createDataFrame([(*t, "own") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, piece string").repartition(4)
    pieces = format_conversations(frame, piece_chars)
    assert pieces.count() == (len(TURNS) if piece_chars == 1 else len(ORDERED))
    found = {r.conv_id: r for r in read_back(pieces).collect()}
    assert found.keys() == ORDERED.keys()
    for conv, turns in ORDERED.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars == sum(len(format_turn(*t)) for t in turns)


def test_no_conversations(spark):
    assert read_back(format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))).count() == 0
