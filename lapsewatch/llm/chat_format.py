"""Conversations as training text that can be read back turn by turn.

Every turn is written between marks, and a deterministic parser reads the result again.
Should the parser recover anything but the turn that went in, as when a user's text holds
a mark itself, the text is escaped and the turn written anew. Conversations are put
together turn by turn in sorted partitions, so a very long one takes no more memory than
a short one; it comes in several pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks before and after the text of each role. Turns of other roles name theirs in the text.
MARKS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER, NAMED, OTHER_END = "[ROLE]", "[/ROLE]", "[END]"
CONTROL = [m for marks in MARKS.values() for m in marks] + [OTHER, NAMED, OTHER_END]

# No mark holds the first character of a mark further on. So none can begin within a text and
# end in the mark behind it, and escaping a text is enough to tell it from its marks.
_HEADS = "".join(sorted({m[0] for m in CONTROL}))
_BODIES = "|".join(re.escape(m[1:]) for m in sorted(CONTROL, key=len, reverse=True))
_ANY = re.compile(rf"([{re.escape(_HEADS)}])(\\*)({_BODIES})")
_MARK = re.compile("|".join(re.escape(m) for m in CONTROL))


def escape(text: str) -> str:
    """One backslash more behind the first character of everything that is a mark but for backslashes."""
    return _ANY.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ANY.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _written(role: str, text: str) -> str:
    if role in MARKS:
        return MARKS[role][0] + text + MARKS[role][1]
    return f"{OTHER}{role}{NAMED}{text}{OTHER_END}"


class Unreadable(ValueError):
    """A text that is not a sequence of marked turns."""


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end bound its escaped text."""
    opening = {first: (role, last) for role, (first, last) in MARKS.items()}
    turns, at = [], 0

    def until(mark: str, start: int) -> int:
        found = _MARK.search(formatted, start)
        if not found or found[0] != mark:
            raise Unreadable(f"no {mark} after place {start}")
        return found.start()

    while at < len(formatted):
        mark = _MARK.match(formatted, at)
        if mark and mark[0] in opening:
            (role, last), start = opening[mark[0]], mark.end()
        elif mark and mark[0] == OTHER:
            named = until(NAMED, mark.end())
            role, last, start = unescape(formatted[mark.end() : named]), OTHER_END, named + len(NAMED)
        else:
            raise Unreadable(f"no turn begins at place {at}")
        end = until(last, start)
        turns.append((role, unescape(formatted[start:end]), start, end))
        at = end + len(last)
    return turns


def format_turn(role: str, text: str) -> str:
    """The turn between its marks, escaped only if it cannot be read back as it is."""
    for name, body in ((role, text), (role, escape(text)), (escape(role), escape(text))):
        formatted = _written(name, body)
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except Unreadable:
            pass
    raise Unreadable(f"a turn of {len(text)} characters cannot be formatted")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [format_turn(role or "", text or "") for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(turns, pa.string())], names=["conv_id", "turn", "formatted"])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _joined(batches: Iterator[pa.RecordBatch], piece_chars: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns as pieces of about ``piece_chars`` characters, each with the spans that count for the loss."""

    def piece() -> pa.RecordBatch:
        text = "".join(held)
        loss = [{"start": start, "end": end} for role, _, start, end in parse(text) if role == "assistant"]
        columns = [pa.array([conv], kind), pa.array([number]), pa.array([text], pa.string()), pa.array([loss], SPANS)]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "piece", "formatted", "loss"])

    held: list[str] = []
    conv, number, size, kind = None, 0, 0, None
    for batch in batches:
        kind = batch.column(0).type
        for own, turn in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if held and (own != conv or size >= piece_chars):
                yield piece()
                number = number + 1 if own == conv else 0
                held, size = [], 0
            conv = own
            held.append(turn)
            size += len(turn)
    if held:
        yield piece()


def format_conversations(turns: DataFrame, piece_chars: int = 1 << 20) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) as text with marked turns.

    Returns ``conv_id``, ``piece``, ``formatted`` and ``loss``, the spans of ``formatted`` that
    hold what the assistant says. A conversation is one row, or, from ``piece_chars`` characters
    on, several whose pieces follow one another; turns are never cut. Its turns are in the order
    of ``turn``, those without one last; turns with one number are in the order of their formatted
    text, and repeated rows stay. A null role or text counts as empty. Rows without a ``conv_id``
    form one conversation. An empty table gives an empty result.
    """
    conv, turn = (f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    rows = turns.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    formatted = rows.mapInArrow(_format, f"{conv}, {turn}, formatted string")
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
    return ordered.mapInArrow(lambda b: _joined(b, piece_chars), f"{conv}, piece bigint, formatted string, loss array<struct<start: bigint, end: bigint>>")


class _Digest:
    """What is read back from one conversation."""

    def __init__(self, conv: object):
        self.conv, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        self.chars += len(formatted)
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        for span in loss:
            text = unescape(formatted[span["start"] : span["end"]])
            self.loss_chars += len(text)
            self.learned.update(text.encode())

    def row(self) -> tuple:
        return self.conv, self.turns, self.said.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def table(done: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    digest, done, kind = None, [], None
    for batch in batches:
        kind = batch.column(0).type
        for conv, formatted, loss in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3))):
            if digest is None or digest.conv != conv:
                done += [digest.row()] if digest else []
                digest = _Digest(conv)
            digest.add(formatted, loss)
        if len(done) >= 1000:
            yield table(done)
            done = []
    if digest:
        yield table([*done, digest.row()])


def read_back(pieces: DataFrame) -> DataFrame:
    """One row per conversation with digests of what a reader of ``pieces`` recovers.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed;
    ``loss_chars`` and ``loss_sha256`` cover the text within the loss spans, unescaped. The pieces
    of a conversation must lie in one partition in their order, as ``format_conversations`` leaves them.
    """
    kind = pieces.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return pieces.select("conv_id", "piece", "formatted", "loss").mapInArrow(_read_back, schema)
