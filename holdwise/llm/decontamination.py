"""Documents that contain passages of a benchmark, found by shared character q-grams.

Benchmark items are cut into overlapping passages: long ones, which leave more
room for edits that lie close together, and short ones at small steps, so that a
quote of part of an item holds one of them whole.  An occurrence of a passage
of m characters with at most k edits shares at least m - q + 1 - q*k of its
q-grams with the passage, and they lie within k + 1 neighbouring diagonals
(place in the text minus place in the passage).  Shared q-grams are counted in
overlapping bands of diagonals; only regions that reach the bound are aligned,
within the band, to find their true number of edits.

Texts are compared lower-cased, with each run of white space as one space and no
longer run of any byte than two passages, in which a passage fits everywhere
alike.  Lengths and edits count UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.llm.text_arrays import SPACES, document_slices, utf8
from holdwise.sources.tables import read_table

Q = 8
# Bytes of a passage and from one passage to the next; a quote of 71 bytes holds a short passage whole.
PASSAGES = ((120, 60), (60, 12))
EDITS_PERCENT = 8
# Benchmark text searched for in one pass over the documents; its index has about seven entries a byte.
BLOCK_BYTES = 2 << 20
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType()),
                                  T.StructField("excerpt", T.StringType())]))
_SLOT_BITS = 22
# Longest run of one byte that is kept, and shared q-grams counted at a time.
RUN_BYTES = 2 * PASSAGES[0][0]
COUNTED_GRAMS = 4_000_000
# Regions aligned side by side, and more edits than any passage can have.
REGIONS = 4096
FAR = 10 ** 6


@dataclass
class Passages:
    """Passages of a benchmark and an index from q-grams to their places in them."""

    item: np.ndarray
    text: list[bytes]
    edits: np.ndarray  # allowed in each passage
    grams: np.ndarray  # distinct, ascending
    first: np.ndarray  # of each gram's places, with a last entry for the end
    passage: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray  # for a hash of a gram: whether any gram has it


def normal(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts as they are compared."""
    data, bounds = utf8(pc.utf8_lower(texts))
    space = SPACES[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    changes = np.ones(len(data), bool)
    changes[1:] = data[1:] != data[:-1]
    changes[bounds[:-1][np.diff(bounds) > 0]] = True
    place = np.arange(len(data))
    keep &= place - np.maximum.accumulate(np.where(changes, place, 0)) < RUN_BYTES
    data = np.where(space, np.uint8(32), data)[keep]
    return data, np.append(0, np.cumsum(keep))[bounds]


def _grams(data: np.ndarray) -> np.ndarray:
    """The q bytes from each place on, as one number."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


def index_passages(items: pa.Table, passages: tuple[tuple[int, int], ...] = PASSAGES, edits_percent: int = EDITS_PERCENT) -> Passages:
    """Index of ``items`` (item_id, text); items shorter than q bytes can't be searched for and are left out."""
    data, bounds = normal(items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string()))
    item, text = [], []
    for number, (a, b) in zip(items["item_id"].to_pylist(), zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        raw = data[a:b].tobytes().strip()
        cuts = {(start, min(start + length, len(raw))) for length, stride in passages
                for last in [max(len(raw) - length, 0)] for start in (*range(0, last, stride), last)}
        for passage in dict.fromkeys(raw[start:end] for start, end in sorted(cuts)) if len(raw) >= Q else ():
            item.append(number)
            text.append(passage)
    sizes = np.array([len(x) for x in text], np.int64)
    # Never more edits than leave one q-gram whole.
    edits = np.minimum(sizes * edits_percent // 100, (sizes - Q) // Q)
    grams = [_grams(np.frombuffer(x, np.uint8)) for x in text]
    every = np.concatenate(grams) if grams else np.empty(0, np.uint64)
    order = np.argsort(every, kind="stable")
    distinct, first = np.unique(every[order], return_index=True)
    maybe = np.zeros(1 << _SLOT_BITS, bool)
    maybe[_slot(distinct)] = True
    return Passages(np.array(item, np.int64), text, edits, distinct, np.append(first, len(every)),
                    np.repeat(np.arange(len(text)), [len(g) for g in grams])[order],
                    np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, int)])[order].astype(np.int64), maybe)


def _bands(at: np.ndarray, gram: np.ndarray, known: Passages, shift: int, limit: np.int64) -> np.ndarray:
    """Passage and band of diagonals, as one number, of each pair of equal q-grams in the text and in a passage."""
    n = known.first[gram + 1] - known.first[gram]
    place = np.repeat(known.first[gram] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
    passage = known.passage[place]
    return passage * limit + (np.repeat(at, n) - known.offset[place] + shift) // (known.edits[passage] + 1)


def find_regions(data: np.ndarray, bounds: np.ndarray, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, passage and lowest diagonal of each band whose shared q-grams reach the bound."""
    grams = _grams(data)
    at = np.flatnonzero(known.maybe[_slot(grams)])
    gram = np.minimum(np.searchsorted(known.grams, grams[at]), len(known.grams) - 1)
    exact = known.grams[gram] == grams[at]
    at, gram = at[exact], gram[exact]
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + Q <= bounds[text + 1]
    at, gram, text = at[inside], gram[inside], text[inside]
    lengths = np.array([len(x) for x in known.text], np.int64)
    shift = 2 * int(lengths.max())  # no diagonal or band is negative
    limit = np.int64(len(data) + 2 * shift)
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.cumsum(known.first[gram + 1] - known.first[gram])
    start = 0
    while start < len(at):  # a frequent q-gram of a repetitive passage has very many places
        end = max(int(np.searchsorted(places, (places[start - 1] if start else 0) + COUNTED_GRAMS, "right")), start + 1)
        band = _bands(at[start:end], gram[start:end], known, shift, limit)
        keys, group = np.unique(np.concatenate([keys, band, band - 1]), return_inverse=True)
        counts = np.bincount(group, np.concatenate([counts, np.ones(2 * len(band), np.int64)])).astype(np.int64)
        start = end
    passage = keys // limit
    sizes = lengths[passage]
    enough = counts >= sizes - Q + 1 - Q * known.edits[passage]
    passage, low = passage[enough], (keys[enough] % limit) * (known.edits[passage[enough]] + 1) - shift
    # The band lies in the text that holds the middle of the passage.
    middle = np.clip(low + known.edits[passage] + sizes[enough] // 2, 0, max(len(data) - 1, 0))
    return np.searchsorted(bounds, middle, "right") - 1, passage, low


def align(data: np.ndarray, start: np.ndarray, end: np.ndarray, passages: list[bytes], low: np.ndarray,
          width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each passage and a run of its text on the diagonals ``low`` to ``low + width``, and the run's end.

    All passages are aligned side by side, one byte of each at a time.
    """
    sizes = np.array([len(x) for x in passages], np.int64)
    letters = np.zeros((len(passages), int(sizes.max(initial=0))), np.uint8)
    letters[np.arange(letters.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(passages), np.uint8)
    lanes = np.arange(int(width.max(initial=0)) + 1)
    at, used = low[:, None] + lanes, lanes <= width[:, None]
    start, end = start[:, None], end[:, None]
    row = np.where(used & (at >= start) & (at <= end), 0, FAR)
    for i in range(letters.shape[1]):
        same = data[np.clip(at, 0, len(data) - 1)] == letters[:, i, None]
        best = np.where((at >= start) & (at < end), row + ~same, FAR)
        best[:, :-1] = np.minimum(best[:, :-1], row[:, 1:] + 1)  # the passage has a byte that the text lacks
        best = np.minimum.accumulate(best - lanes, axis=1) + lanes  # the text has a byte that the passage lacks
        row = np.where(i < sizes[:, None], np.where(used, best, FAR), row)
        at += 1
    lane = row.argmin(axis=1)
    return row.min(axis=1), np.minimum(low + lane + sizes, end[:, 0])


def _verified(data: np.ndarray, bounds: np.ndarray, known: Passages) -> Iterator[tuple[int, int, int, int, str]]:
    """Text number, item, passage length, edits and excerpt of every region that holds its passage within the allowed edits."""
    regions = find_regions(data, bounds, known)
    for first in range(0, len(regions[0]), REGIONS):
        text, passage, low = (x[first:first + REGIONS] for x in regions)
        allowed, raw = known.edits[passage], [known.text[k] for k in passage.tolist()]
        edits, end = align(data, bounds[text], bounds[text + 1], raw, low, 2 * allowed + 1)
        for k in np.flatnonzero(edits <= allowed).tolist():
            begin = max(int(end[k]) - len(raw[k]), int(bounds[text[k]]))
            yield int(text[k]), int(known.item[passage[k]]), len(raw[k]), int(edits[k]), data[begin:end[k]].tobytes().decode(errors="ignore")


def flag_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(document, leaks): each row of ``docs`` as a struct, and the passages of ``benchmark`` (item_id, text) in its text.

    ``leaks`` has one entry for each benchmark item found, with the edits of
    its best passage, the longest found and of those the one with the fewest
    edits, and that part of the normalised text; it is empty for
    clean, null and empty texts, and if the benchmark is empty.  The benchmark
    is searched for in blocks of bounded size, each in a pass over all rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.select(F.struct("*").alias("document"), F.lit(None).cast(LEAKS).alias("leaks"))
    schema = T.StructType([T.StructField("document", docs.schema), T.StructField("leaks", LEAKS)])
    for block in range(blocks):
        known = index_passages(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if known.text:
            found = found.mapInArrow(_searcher(known), schema)
    return found.select("document", F.coalesce("leaks", F.array().cast(LEAKS)).alias("leaks"))


def _searcher(known: Passages):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("leaks")
            row = 0
            for rows, texts in document_slices(iter([batch])):
                data, bounds = normal(texts)
                leaks: list[dict] = [{} for _ in range(len(texts))]
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for text, item, length, edits, excerpt in _verified(data, bounds, known):
                    if (text, item) not in best or (-length, edits) < best[text, item]:
                        best[text, item] = -length, edits
                        leaks[text][item] = {"item_id": item, "edits": edits, "excerpt": excerpt}
                earlier = before.slice(row, len(texts)).to_pylist()
                row += len(texts)
                lists = [(old or []) + list(new.values()) for old, new in zip(earlier, leaks)]
                yield pa.record_batch([rows, pa.array(lists, batch.schema.field("leaks").type)], ["document", "leaks"])

    return search


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, item_id, edits, excerpt) for every benchmark item found in a document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (flag_leaks(docs, read_table(spark, data_dir, "benchmark"))
            .select("document.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))
