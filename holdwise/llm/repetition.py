"""Quality rules for documents: size, symbols and lines, and how much of a text repeats itself.

Repetition is read off a suffix array over the words of a text.  Neighbours in
the array share their longest common prefix; a run of neighbours with a common
prefix of n words is a repeated passage of n words that no longer one contains
at that place.  The passages' spans are united, and a text fails if they cover
too much of it or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from holdwise.llm.text_arrays import document_slices, mix, span_hashes, utf8, word_spans
from holdwise.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
# Words of the windows whose repetition the base rules count.
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """A text passes with at least ``words`` words and none of the percentages exceeded.

    ``window_percent`` limits the words in repeated windows of ``WINDOW`` words.
    Passages of ``passage_words`` words or more that occur again may cover
    ``covered_percent`` of the characters in words; the longest may have
    ``longest_words`` words.
    """

    words: int = 10
    window_percent: int = 20
    passage_words: int = 8
    covered_percent: int = 20
    longest_words: int = 50


MEASURES = T.StructType([
    *[T.StructField(name, T.LongType()) for name in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_chars", "longest_repeat")],
    T.StructField("repeats", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))),
])


def longest_repeats(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For every word, the length in words of the longest passage from there on that its text has elsewhere, too.

    ``text`` has the ascending text number of each word, ``words`` its hash.
    Suffixes are ordered by prefixes of 1, 2, 4, ... words; only those not yet
    told apart are ordered again.
    """
    n = len(words)
    rank = _first_places(np.unique(mix(words + mix(text.astype(np.uint64) + np.uint64(1))), return_inverse=True)[1])
    levels, step = [rank], 1
    while len(tied := np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)):
        later = np.minimum(tied + step, n - 1)
        inside = (tied + step < n) & (text[later] == text[tied])
        key = np.where(inside, rank[later] + 1, 0)
        order = np.lexsort((key, rank[tied]))
        old, new = rank[tied][order], key[order]
        place = np.arange(len(tied))
        group = np.append(True, old[1:] != old[:-1])
        part = group | np.append(True, new[1:] != new[:-1])
        rank = rank.copy()
        rank[tied[order]] = old + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank)
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # Common prefix of neighbours, from the longest steps to the shortest.
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in reversed(range(len(levels))):
        known = np.append(levels[level], -1)
        common += np.where(known[suffixes[:-1] + common] == known[suffixes[1:] + common], 1 << level, 0)
    longest = np.zeros(n, np.int64)
    longest[suffixes[1:]] = common
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common)
    return longest


def _first_places(groups: np.ndarray) -> np.ndarray:
    """Rank of each item where equal items share the place of the first of them."""
    size = np.bincount(groups)
    return (np.cumsum(size) - size)[groups]


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in at least one of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:]
    ends = ends - (data[ends - 1] == 10)
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    text = np.searchsorted(bounds, starts, "right") - 1
    lines = mix(span_hashes(data, starts, ends) + mix(text.astype(np.uint64) + np.uint64(1)))
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False
    return np.bincount(text[again], minlength=len(bounds) - 1)


def measures(texts: pa.Array, passage_words: int) -> pa.StructArray:
    """The columns of ``MEASURES`` for each text."""
    data, bounds = utf8(texts)
    n = len(texts)
    starts, ends, text = word_spans(data, bounds)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # characters before each byte
    symbols = np.append(0, np.cumsum(SYMBOLS[data]))
    word_chars = chars[ends] - chars[starts]
    longest = longest_repeats(text, span_hashes(data, starts, ends))
    window = np.flatnonzero(longest >= WINDOW)
    passage = np.flatnonzero(longest >= passage_words)
    in_window = _covered(window, np.full(len(window), WINDOW), len(text))
    in_passage = _covered(passage, longest[passage], len(text))
    first = in_passage & np.append(True, ~in_passage[:-1] | (text[1:] != text[:-1]))[:len(text)]
    last = in_passage & np.append(~in_passage[1:] | (text[1:] != text[:-1]), True)[:len(text)]
    begin, length = chars[starts[first]] - chars[bounds[text[first]]], chars[ends[last]] - chars[starts[first]]
    top = np.zeros(n, np.int64)
    np.maximum.at(top, text[passage], longest[passage])
    total = lambda values: np.bincount(text, values, n).astype(np.int64)
    spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(length)], ["start", "length"])
    offsets = pa.array(np.searchsorted(text[first], np.arange(n + 1)), pa.int32())
    columns = [total(None), total(word_chars), symbols[bounds[1:]] - symbols[bounds[:-1]],
               _repeated_lines(data, bounds, starts), total(in_window), total(np.where(in_passage, word_chars, 0)), top]
    return pa.StructArray.from_arrays([*map(pa.array, columns), pa.ListArray.from_arrays(offsets, spans)], MEASURES.fieldNames())


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(document, measures, base_failed, kept): each row of ``docs`` as a struct, with its verdict.

    ``measures.repeats`` has the start and length in characters of each stretch
    of repeated passages, first occurrences included.  A null text counts as an
    empty one, which has no words and so fails.  Texts are split into words at
    ASCII white space and compared as they are, without changing case.
    """
    schema = T.StructType([T.StructField("document", docs.schema), T.StructField("measures", MEASURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_slices(batches):
            yield pa.record_batch([rows, measures(texts, limits.passage_words)], ["document", "measures"])

    measured = docs.selectExpr("struct(*) AS document").mapInArrow(measure, schema)
    base_failed = f"measures.n_words < {limits.words} OR 100 * measures.n_repeat_words > {limits.window_percent} * measures.n_words"
    repetitive = (f"100 * measures.repeated_chars > {limits.covered_percent} * measures.word_chars "
                  f"OR measures.longest_repeat > {limits.longest_words}")
    return measured.selectExpr("*", f"{base_failed} AS base_failed", f"NOT ({base_failed} OR {repetitive}) AS kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, symbols, repeated lines and words of every document, and whether it passes the quality rules."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("document.doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
                         "measures.n_repeat_words", "base_failed", "kept", "measures.repeated_chars", "measures.longest_repeat")
