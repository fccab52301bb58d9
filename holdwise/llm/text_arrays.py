"""Whole columns of text as numpy arrays: Arrow string buffers, word spans, span hashes.

The functions work on the UTF-8 bytes of many texts at once, so tasks spend
their time in numpy instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time; numpy temporaries take a few tens of bytes per text byte.
SLICE_BYTES = 2_000_000

# Odd, and 3 modulo 8, so that swapped bytes keep nearly all 64 bits apart.
_BASE = 0x9E3779B97F4A7C1B


def strings(column: pa.Array) -> pa.Array:
    """The column as 64-bit-offset strings without nulls (null: empty text)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets at which each begins and ends."""
    column = strings(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about ``max_bytes`` of text; a longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2 ** 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes give equal hashes anywhere."""
    n = 1 << max(int(len(data)).bit_length(), 21)
    up, down = _powers(n)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def document_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                    max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.StructArray, pa.Array]]:
    """(documents, texts) in runs of about ``max_bytes`` from batches whose first column is a struct of a document."""
    for batch in batches:
        rows = batch.column(0)
        texts = pa.record_batch([strings(rows.field(text)), rows], ["text", "row"])
        for part in slices(iter([texts]), "text", max_bytes):
            yield part.column("row"), part.column("text")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased; all others stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


# Bytes between words: space, tab, LF, VT, FF and CR; and everything but letters and digits.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_spans(data: np.ndarray, bounds: np.ndarray,
               gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, a run without bytes of ``gaps``."""
    gap = gaps[data]
    first = np.ones(len(data) + 1, bool)
    first[1:len(data)] = gap[:-1]
    first[bounds] = True  # a text begins a word even where the text before ended without a space
    starts = np.flatnonzero(first[:-1] & ~gap)
    stops = np.flatnonzero(np.append(gap, True) | first)
    ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle of ``width`` words, sorted by both.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    starts, ends, text = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    n = len(words)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        later = np.zeros(n, np.uint64)
        later[:n - k] = np.where(text[k:] == text[:n - k], words[k:], np.uint64(0))[:n - k] if k < n else 0
        joined = mix(joined * np.uint64(_BASE) + later)
    per_text = np.bincount(text, minlength=len(bounds) - 1)
    before = np.cumsum(per_text) - per_text
    at = np.arange(n) - before[text]
    whole = (at + width <= per_text[text]) | ((at == 0) & (per_text[text] < width))
    text, joined = text[whole], joined[whole]
    # One sort key holds the text number and the high bits of the hash.
    bits = np.uint64(max(len(bounds) - 1, 1).bit_length())
    order = np.argsort((text.astype(np.uint64) << (np.uint64(64) - bits)) | (joined >> bits))
    text, joined = text[order], joined[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (joined[1:] != joined[:-1])
    return text[new], joined[new]
