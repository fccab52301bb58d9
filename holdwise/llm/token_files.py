"""Token ids of documents as Parquet files that can be read selectively.

A file holds one row per document: ``doc_id``, ``part`` and ``position`` (the
ids before it in its part), ``n_tokens`` and the list ``tokens``.  Documents
are in ascending doc_id order within and across files.  Lengths can be read
without the tokens, and the statistics of row groups and pages let a reader
skip to chosen documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdwise.llm.text_arrays import slices, span_hashes, utf8
from holdwise.session import new_work_dir
from holdwise.sources.tables import read_table

END_OF_TEXT = 2
SCHEMA = "doc_id long, part int, position long, n_tokens int, tokens array<int>"
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}
# Pieces whose ids a task remembers.
REMEMBERED = 500_000


_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_PLAIN = np.array([32 < b < 127 for b in range(256)])
_TWO_BYTES = np.array([0xC3 <= b <= 0xDF for b in range(256)])  # first bytes of characters none of which is white space


class PieceEncoder:
    """Token ids of many texts, each distinct piece of text encoded once.

    A byte-level BPE tokenizer of the common kind splits text before it merges
    bytes: always before a single space or line feed that stands between two
    other characters, after such a line feed, and between a letter and a
    punctuation mark.  Texts are cut only there, so the ids of the pieces put
    together are the ids of the text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has its own core and no more
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token: one character stands for one
        self.width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # No cut before a mark that a special token such as <|endoftext|> has inside.
        special = "".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values()).encode()
        self.mark = _MARK & ~np.isin(np.arange(256), list(special))
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.first, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and their number for each text."""
        cut = self._cuts(data)
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        pieces, first, piece = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED:
            self.forget()
        known = np.array([self.place.get(x, -1) for x in pieces.tolist()], np.int64)
        new = np.flatnonzero(known < 0)
        if len(new):
            # Pieces that begin with the space before a word can be encoded in one string.
            a, b = starts[first[new]], ends[first[new]]
            second = np.minimum(a + 1, len(data) - 1)
            apart = ~((data[a] == 32) & (b - a > 1) & (_PLAIN[data[b - 1]] | _TWO_BYTES[data[b - 2]])
                      & (_PLAIN[data[second]] | _TWO_BYTES[data[second]]))
            order = np.argsort(apart, kind="stable")
            new, a, b = new[order], a[order], b[order]
            joined = int((~apart).sum())
            raw = data.tobytes()
            texts = [raw[i:j] for i, j in zip(a.tolist(), b.tolist())]
            strings = [b"".join(texts[i:min(i + 1000, joined)]).decode() for i in range(0, joined, 1000)]
            found = self.tokenizer.encode_batch_fast(strings + [x.decode() for x in texts[joined:]], add_special_tokens=False)
            ids = np.concatenate([np.array(x.ids, np.int32) for x in found])
            stop = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(b - a)) + 1
            size = np.diff(stop, prepend=0)
            known[new] = np.arange(len(self.size), len(self.size) + len(new))
            self.place.update(zip(pieces[new].tolist(), known[new].tolist()))
            self.first = np.append(self.first, len(self.ids) + stop - size)
            self.size = np.append(self.size, size)
            self.ids = np.append(self.ids, ids)
        at = known[piece]
        size = self.size[at]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.first[at] - before, size) + np.arange(int(size.sum()))]
        text = np.searchsorted(bounds, starts, "right") - 1
        return ids, np.bincount(text, size, len(bounds) - 1).astype(np.int64)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether the tokenizer surely splits before each byte; unsure cases are no cut."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 3:
            at = np.flatnonzero((data[2:-1] == 32) | (data[2:-1] == 10)) + 2
            alone = ((_PLAIN[data[at - 1]] | _TWO_BYTES[data[at - 2]]) & (_PLAIN[data[at + 1]] | _TWO_BYTES[data[at + 1]]))
            at = at[alone]
            cut[at] = True
            cut[at[data[at] == 10] + 1] = True
            cut[1:-1] |= _LETTER[data[:-1]] & self.mark[data[1:]]
        return cut[:-1]


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_OF_TEXT, encoding: str = "dictionary",
                 row_group_bytes: int = 64 << 20, page_rows: int = 1000) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and write the files to ``path``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's file.  A
    null or empty text has only ``end_id``; no rows give an empty table.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position, encoder = TaskContext.get().partitionId(), 0, PieceEncoder(tokenizer_json)
        for batch in slices(batches, "text"):
            ids, counts = encoder.encode(*utf8(batch.column("text")))
            ends = np.cumsum(counts)
            tokens = np.insert(ids, ends, end_id)
            offsets = np.append(0, ends + np.arange(1, len(counts) + 1))
            yield pa.record_batch([
                batch.column("doc_id").cast(pa.int64()), pa.array(np.full(len(counts), part, np.int32)),
                pa.array(position + offsets[:-1]), pa.array((counts + 1).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.astype(np.int32)))],
                ["doc_id", "part", "position", "n_tokens", "tokens"])
            position += int(offsets[-1])

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    options = ENCODINGS[encoding] | {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows}
    rows.mapInArrow(encode, SCHEMA).write.options(**options, compression="zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``: the ids of all documents before this one."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per part, a few thousand at most.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return (rows.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("part_start") + F.col("position")).drop("part_start"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        raw = memoryview(lists.values.to_numpy().astype("<u4").tobytes())
        at = (lists.offsets.to_numpy() * 4).tolist()
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                              ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from freshly written files."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer_json, path)
    rows = read_tokens(spark, path).select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")
    return rows.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
