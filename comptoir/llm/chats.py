"""Chat records of any known layout as text for training, with the parts to learn from marked.

Records differ in where they keep their turns: a list of messages, a prompt and its response, an
instruction with an input. The paths of a record's fields, hashed, are its layout's fingerprint; for
each fingerprint one declarative mapping is chosen, which turns the record into turns of a role
and a text. A template then writes the turns, escaping its control strings where a text contains
them, so that no text can pass for a mark and all of it can be read back.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters after which a conversation's text goes on in a further row.
PIECE_CHARS = 4_000_000


@dataclass(frozen=True)
class ListLayout:
    """Turns in a list of objects, each with a role and a text; ``turns`` '' means that the record itself is one turn."""

    turns: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def needs(self) -> set[str]:
        inside = f".{self.turns}[]" if self.turns else ""
        return {f"{inside}.{self.role}", f"{inside}.{self.text}"}

    def read(self, record: dict) -> list[tuple[str, str]]:
        turns = record[self.turns] if self.turns else [record]
        return [(self.roles.get(role := _text(t.get(self.role)), role), _text(t.get(self.text))) for t in turns if isinstance(t, dict)]


@dataclass(frozen=True)
class FieldLayout:
    """One turn per role, made of the named fields that are not empty, with a blank line between them; optional roles may lack all of theirs."""

    fields: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ("system",)

    def needs(self) -> set[str]:
        return {f".{names[0]}" for role, names in self.fields if role not in self.optional}

    def read(self, record: dict) -> list[tuple[str, str]]:
        turns = [(role, "\n\n".join(t for name in names if (t := _text(record.get(name))))) for role, names in self.fields]
        return [(role, text) for role, text in turns if text or role not in self.optional]


#: The known layouts; where several fit a record, the first is taken.
LAYOUTS: dict[str, ListLayout | FieldLayout] = {
    "messages": ListLayout("messages", "role", "content"),
    "speakers": ListLayout("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "instruction": FieldLayout((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    "prompt": FieldLayout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "completion": FieldLayout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    "turn": ListLayout("", "role", "text"),
}


def _text(value: Any) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value: Any, path: str = "") -> set[str]:
    """The paths of all fields in parsed JSON: ``.messages[].role`` for the roles in a list of messages."""
    if isinstance(value, dict):
        return {p for name, inner in value.items() for p in (f"{path}.{name}", *field_paths(inner, f"{path}.{name}"))}
    if isinstance(value, list):
        return {p for inner in value for p in field_paths(inner, f"{path}[]")}
    return set()


def fingerprint(paths: set[str]) -> str:
    """A hash of a record's field paths, whatever their order."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "replace"), digest_size=8).hexdigest()


def canonical_turns(records: DataFrame, keys: Sequence[str], layouts: dict[str, ListLayout | FieldLayout] | None = None) -> DataFrame:
    """The turns of all JSON ``record`` texts: the ``keys`` of the record, place, role, text, layout, fingerprint.

    ``place`` counts a record's turns from 0. A null text or role is an empty one. A record without
    turns, of no known layout, or that is no JSON object gives one row with null place, role and
    text, so that nothing is lost unseen. Repeated records give repeated turns; columns other than
    ``keys`` and ``record`` are not read.
    """
    layouts = LAYOUTS if layouts is None else layouts
    needs = {name: layout.needs() for name, layout in layouts.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: dict[str, str | None] = {}
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch["record"].to_pylist()):
                try:
                    record = json.loads(text or "")
                except ValueError:
                    record = None
                paths = field_paths(record)
                known = fingerprint(paths)
                if known not in chosen:
                    chosen[known] = next((name for name in layouts if needs[name] <= paths), None)
                name = chosen[known] if isinstance(record, dict) else None
                turns = layouts[name].read(record) if name else []
                turns = [(place, *turn, name, known) for place, turn in enumerate(turns)] or [(None, None, None, name, known)]
                rows += [i] * len(turns)
                found += turns
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), *[pa.string()] * 4), strict=True)] if found else []
            if columns:
                yield pa.record_batch([*batch.select(list(keys)).take(pa.array(rows)).columns, *columns], names=[*keys, "place", "role", "text", "layout", "fingerprint"])

    records = records.select(*keys, F.col("record").cast("string").alias("record"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema if f.name in keys)
    return records.mapInArrow(read, f"{schema}, place int, role string, text string, layout string, fingerprint string")


@functools.cache
def _backslashes(controls: tuple[str, ...], repeat: str) -> re.Pattern:
    """Finds the backslashes between the first character of a control string and the rest of it."""
    return re.compile("|".join(f"(?<={re.escape(c[0])})\\\\{repeat}(?={re.escape(c[1:])})" for c in controls))


@dataclass(frozen=True)
class Template:
    """Marks around a turn's role and text, and the control strings that no text may contain.

    Control strings begin with ``<`` or ``[`` and have neither further on. In a text, a backslash is
    put after that first character; where backslashes already stand there, they become one more.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learn: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def escape(self, text: str) -> str:
        return _backslashes(self.controls, "*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return _backslashes(self.controls, "+").sub(lambda m: m[0][1:], text)

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn as text, and where in it the turn's own text starts and ends."""
        head = self.begin + self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = self.escape(text)
        return head + body + self.end, len(head), len(head) + len(body)

    def read(self, text: str) -> Iterator[tuple[str, str]]:
        """Roles and texts of the turns written in ``text``."""
        for role, body in re.findall(f"{re.escape(self.begin)}(.*?)\n(.*?){re.escape(self.end)}", text, re.DOTALL):
            yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role)), self.unescape(body)


CHAT = Template()


def format_chats(turns: DataFrame, order: Sequence[str], template: Template = CHAT, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Conversations as training text: conv_id, piece, text, and ``learn``, the spans of text to learn from.

    ``turns`` has conv_id, the ``order`` columns, role and text; equal places are put in order of role
    and text, a null place first. Rows without a role, as records of unknown layout give, are no turns.
    Spans count characters from 0, and hold the escaped texts of the template's ``learn`` roles,
    without marks. A conversation is one row, unless it is longer than ``piece_chars``: then it goes on
    in further pieces, so that no task holds more than one of them.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, piece, parts, size, learn, done = None, 0, [], 0, [], []

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.int64(), pa.int32(), pa.string(), spans), strict=True)]
            return pa.record_batch(columns, names=["conv_id", "piece", "text", "learn"])

        held = 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if parts and (conv_id != now or size > piece_chars):
                    done.append((now, piece, "".join(parts), learn))
                    held += size
                    piece, parts, size, learn = piece + 1 if conv_id == now else 0, [], 0, []
                    if held > piece_chars:
                        yield rows()
                        done, held = [], 0
                now = conv_id
                written, start, end = template.write(role, text or "")
                if role in template.learn:
                    learn.append({"start": size + start, "end": size + end})
                parts.append(written)
                size += len(written)
        if parts:
            done.append((now, piece, "".join(parts), learn))
        if done:
            yield rows()

    turns = turns.where("role is not null").select(F.col("conv_id").cast("long").alias("conv_id"), *order, "role", "text")
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", *order, "role", "text")
    return turns.mapInArrow(write, "conv_id long, piece int, text string, learn array<struct<start: long, end: long>>")


def conversation_digests(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """What formatted conversations hold, read back from their text.

    Per conversation: conv_id; n_turns; turns_sha256 over each turn's role and text, each followed by a
    line break; loss_chars and loss_sha256, length and checksum of all text to learn from; and
    formatted_chars. Pieces are read one after another, so a long conversation needs no more memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found, done = None, None, []
        for batch in batches:
            for conv_id, text, learn in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "learn")), strict=True):
                if found is None or conv_id != now:
                    if found:
                        done.append(found)
                    now, found = conv_id, [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in template.read(text):
                    found[1] += 1
                    found[2].update(f"{role}\n{body}\n".encode())
                for span in learn:
                    own = template.unescape(text[span["start"] : span["end"]])
                    found[3] += len(own)
                    found[4].update(own.encode())
                found[5] += len(text)
            yield rows(done)
            done = []
        if found:
            yield rows([found])

    def rows(found: list) -> pa.RecordBatch:
        plain = [[f[0], f[1], f[2].hexdigest(), f[3], f[4].hexdigest(), f[5]] for f in found]
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.record_batch([pa.array([p[i] for p in plain], t) for i, t in enumerate(types)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
