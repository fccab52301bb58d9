"""Conversations as training text with a loss mask, assembled column by column.

A turn becomes ``### role: text</turn>`` and a line feed.  Inside roles and
texts a backslash stands before whatever could be read as markup, so the turns
can be read back exactly.  The mask covers the texts of the assistant.

Whole columns of turns are put together at once: from the lengths of all
segments follow their offsets, and headers, contents and ends are scattered
into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.text_arrays import slices, strings, utf8

END = b"</turn>"
FORMATTED = "conv_id long, n_turns long, formatted string, mask array<struct<start: int, length: int>>"
_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
_TURN = re.compile(rb"### ((?:\\.|[^\\:])*+): ((?:\\.|(?!</turn>)[^\\])*+)</turn>\n", re.DOTALL)


def _starts_with(data: np.ndarray, word: bytes) -> np.ndarray:
    """Whether ``word`` stands at each byte."""
    found = np.ones(len(data), bool)
    for k, byte in enumerate(word):
        fits = max(len(data) - k, 0)
        found[:fits] &= data[k:] == byte
        found[fits:] = False
    return found


def escape(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a backslash before each backslash, ``### `` and ``</turn>``, and their new offsets."""
    marked = (data == ord("\\")) | _starts_with(data, b"### ") | _starts_with(data, END)
    more = np.append(0, np.cumsum(marked))
    out = np.full(len(data) + int(more[-1]), ord("\\"), np.uint8)
    out[np.arange(len(data)) + more[1:]] = data
    return out, bounds + more[bounds]


def unescape(text: bytes) -> bytes:
    return re.sub(rb"\\(.)", rb"\1", text, flags=re.DOTALL)


def _copy(out: np.ndarray, to: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    """Copy the runs ``data[start:start + size]`` to the places ``to``."""
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(to, size) + step] = data[np.repeat(start, size) + step]


def assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each run of equal conv_id in ``turns`` (conv_id, role, text)."""
    ids = turns.column("conv_id").cast(pa.int64())
    role = strings(turns.column("role")).dictionary_encode()
    headers = [b"### " + re.sub(rb"([\\:])", rb"\\\1", name.encode()) + b": " for name in role.dictionary.to_pylist()]
    number = role.indices.to_numpy()
    head, head_at = np.frombuffer(b"".join(headers), np.uint8), np.append(0, np.cumsum([len(h) for h in headers]))
    text, bounds = escape(*utf8(turns.column("text")))
    end = np.frombuffer(END + b"\n", np.uint8)

    head_size, size = np.diff(head_at)[number], np.diff(bounds)
    total = head_size + size + len(end)
    at = np.append(0, np.cumsum(total))
    out = np.empty(int(at[-1]), np.uint8)
    _copy(out, at[:-1], head, head_at[number], head_size)
    _copy(out, at[:-1] + head_size, text, bounds[:-1], size)
    _copy(out, at[1:] - len(end), end, np.zeros(len(total), np.int64), np.full(len(total), len(end)))

    key, null = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (null[1:] != null[:-1])))
    conversation = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(key))))
    learned = np.flatnonzero(number == role.dictionary.to_pylist().index("assistant")) if b"### assistant: " in headers else new[:0]
    spans = pa.StructArray.from_arrays(
        [pa.array((at[:-1] + head_size - at[new][conversation])[learned], pa.int32()), pa.array(size[learned], pa.int32())],
        ["start", "length"])
    ends = np.searchsorted(conversation[learned], np.arange(len(new) + 1))
    texts = pa.LargeStringArray.from_buffers(len(new), pa.py_buffer(at[np.append(new, len(key))].astype(np.int64)), pa.py_buffer(out))
    return pa.record_batch([ids.take(pa.array(new)), pa.array(np.diff(np.append(new, len(key)))), texts.cast(pa.string()),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans).cast(_SPAN)],
                           ["conv_id", "n_turns", "formatted", "mask"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same sorted rows in batches that end where a conversation ends."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches, "text"):
        ids = batch.column("conv_id").to_pylist()
        first = held[0].column("conv_id")[0].as_py() if held else ids[0]
        last = next((k + 1 for k in range(len(ids) - 2, -1, -1) if ids[k] != ids[-1]), 0)
        if last or ids[-1] != first:
            ready = [*held, batch.slice(0, last)]
            yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, formatted and mask of every conversation in ``turns`` (conv_id, turn, role, text).

    ``mask`` lists the start and length, in UTF-8 bytes of ``formatted``, of
    each assistant text.  Turns are in order of ``turn``, null first; rows that
    tie are ordered by role and text, and repeated rows are kept.  A null role
    or text is empty.  Further columns are ignored.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return rows.mapInArrow(lambda batches: map(assemble, _whole(batches)), FORMATTED)


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            formatted = row["formatted"].encode()
            turns = read_turns(formatted)
            learned = b"".join(unescape(formatted[s["start"]:s["start"] + s["length"]]) for s in row["mask"])
            rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                         "turns_sha256": hashlib.sha256(b"".join(r + b"\n" + t + b"\n" for r, t in turns)).hexdigest(),
                         "loss_chars": len(learned.decode()), "loss_sha256": hashlib.sha256(learned).hexdigest(),
                         "formatted_chars": len(row["formatted"])})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of the turns and of the masked text, read back from formatted conversations."""
    return formatted.select("conv_id", "formatted", "mask").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
