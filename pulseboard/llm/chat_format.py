r"""Chat formatting: conversations as training text with a loss mask.

A turn becomes ``### role: text</turn>`` and a line feed. Inside roles and texts a
backslash breaks up every control string (``###`` turns into ``#\##``, ``</turn>`` into
``<\/turn>``) and doubles every backslash, so the control strings of the template are the
only ones and the text can be read back exactly. In roles, colons get a backslash too.

A batch of turns is assembled by column: the lengths of all segments give their offsets in
one preallocated buffer, and headers, contents and endings are copied there with a few
scatter operations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.text_arrays import slices

LEARNED_ROLE = "assistant"
_OPEN, _COLON, _CLOSE = b"### ", b": ", b"</turn>\n"
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def _escapes(data: np.ndarray, offsets: np.ndarray, colons: bool) -> np.ndarray:
    """Bytes that need a backslash before them; no control string spans two texts."""
    n = len(data)
    out = data == ord("\\")
    if colons:
        out |= data == ord(":")
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for control, at in ((b"###", 1), (b"</turn>", 1)):
        size = n - len(control) + 1
        if size > 0:
            found = text[:size] == text[len(control) - 1 :]
            for i, byte in enumerate(control):
                found &= data[i : i + size] == byte
            out[at : at + size] |= found
    return out


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray, escaped: np.ndarray) -> None:
    """Copy texts to their places in ``out``, each with its backslashes."""
    extra = np.cumsum(escaped)
    before = np.append(0, extra)[offsets[:-1]]
    place = np.arange(len(data)) + extra + np.repeat(at - offsets[:-1] - before, np.diff(offsets))
    out[place] = data
    out[place[escaped] - 1] = ord("\\")


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes of all turns, their offsets, and the [start, end) of each text within."""
    parts = []
    for column, colons in ((roles, True), (texts, False)):
        found = list(slices(column))
        data = np.concatenate([t.data for t in found])
        sizes = np.concatenate([np.diff(t.offsets) for t in found])
        offsets = np.append(0, np.cumsum(sizes))
        escaped = _escapes(data, offsets, colons)
        total = np.append(0, np.cumsum(escaped))
        parts.append((data, offsets, escaped, sizes + total[offsets[1:]] - total[offsets[:-1]]))
    role, text = parts
    turn_ends = np.cumsum(role[3] + text[3] + len(_OPEN) + len(_COLON) + len(_CLOSE))
    starts = np.append(0, turn_ends)
    out = np.empty(starts[-1], np.uint8)
    role_at = starts[:-1] + len(_OPEN)
    text_at = role_at + role[3] + len(_COLON)
    text_end = text_at + text[3]
    for at, fixed in ((starts[:-1], _OPEN), (role_at + role[3], _COLON), (text_end, _CLOSE)):
        out[at[:, None] + np.arange(len(fixed))] = np.frombuffer(fixed, np.uint8)
    _scatter(out, role_at, *role[:3])
    _scatter(out, text_at, *text[:3])
    return out, starts, np.stack([text_at, text_end], 1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text of all conversations, in parts: ``conv_id``, ``part``, ``text``, ``loss``.

    ``loss`` lists the [start, end) characters of ``text`` that a model learns from, the texts of
    assistant turns. A conversation's parts joined in order are the whole conversation; a
    part ends after a turn, and only a conversation that spans batches has several. Turns go by ``turn``,
    equal ones by role and text, with nulls first; a null role or text is empty, and a null
    ``conv_id`` is a conversation of its own. A task holds one batch at a time, however
    long a conversation is.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = object(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_pylist()
            data, starts, spans = assemble(batch.column("role"), batch.column("text"))
            # Offsets in characters leave out the later bytes of each character.
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            learned = np.array([r == LEARNED_ROLE for r in batch.column("role").to_pylist()])
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            rows = []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = part + 1 if ids[start] == last else 0
                last = ids[start]
                loss = chars[spans[start:end][learned[start:end]]] - chars[starts[start]]
                rows.append((last, part, data[starts[start] : starts[end]].tobytes().decode(), loss.tolist()))
            columns = list(zip(*rows, strict=True))
            types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "part", "text", "loss"]
            )

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return placed.select("conv_id", "role", "text").mapInArrow(
        write, "conv_id long, part long, text string, loss array<array<long>>"
    )


def unescaped(text: str) -> str:
    """A role or text as it was before formatting."""
    return _ESCAPE.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescaped(role), unescaped(content)) for role, content in _TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations say, read back from their text.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn, ``loss_sha256`` all text
    under the loss mask. Parts stream through the checksums one after another.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            rows = [(i, n, a.hexdigest(), chars, b.hexdigest(), size) for i, n, a, chars, b, size in done]
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=columns
            )

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if current:
                        done.append(current)
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"]):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for start, end in row["loss"]:
                    learned = unescaped(row["text"][start:end])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(row["text"])
            yield flush()
        if current:
            done.append(current)
        yield flush()

    placed = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return placed.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
