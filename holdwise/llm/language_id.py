"""Language identification by compression: prediction by partial matching over bytes.

Each language has a tree of byte contexts up to three bytes long.  A byte is
predicted from the longest context that the tree holds; with the probability of
an escape (distinct followers over followers plus distinct followers) it is
predicted from the next shorter context, without the bytes that were already
ruled out.  The statistics are frozen after training, so every (context, byte)
has a fixed code length, and the language that codes a text in the fewest bits
is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.llm.text_arrays import document_slices, slices, utf8
from holdwise.sources.tables import read_table

UNDETERMINED = "und"
# Texts of each language that the trees are trained on, and how often a context must occur to be kept.
TRAINING_DOCUMENTS = 1000
MIN_CONTEXT = 100


@dataclass
class LanguageModel:
    """Code lengths in bits, ``bits[language][context * symbols + symbol]``, and the way to a context."""

    languages: list[str]
    symbol: np.ndarray  # of each byte; 0: never seen in training
    symbols: int
    context: np.ndarray  # of the last three symbols: the longest one kept
    bits: np.ndarray


def train(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS, min_context: int = MIN_CONTEXT) -> LanguageModel:
    """Trees for every value of ``lang`` in ``labelled`` (doc_id, text, lang).

    Trains on at most ``per_language`` documents of each language, chosen by a
    hash of doc_id; rows with a null text or lang are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_language).select("doc_id"))
    counts = (labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")
              .mapInArrow(_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    return _model(counts, min_context)


def _shifted(data: np.ndarray, bounds: np.ndarray, back: int) -> np.ndarray:
    """The value ``back`` places before each one, 0 where that lies before the text."""
    out = np.zeros_like(data)
    out[back:] = data[:len(data) - back]
    for k in range(back):
        at = bounds[:-1] + k
        out[at[at < bounds[1:]]] = 0
    return out


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        lang = batch.column("lang").dictionary_encode()
        data, bounds = utf8(batch.column("text"))
        gram = data.astype(np.int64)
        for back in (1, 2, 3):
            gram |= _shifted(data, bounds, back).astype(np.int64) << (8 * back)
        gram |= np.repeat(lang.indices.to_numpy().astype(np.int64), np.diff(bounds)) << 32
        gram, n = np.unique(gram, return_counts=True)
        yield pa.record_batch([lang.dictionary.take(pa.array(gram >> 32)), pa.array(gram & 0xFFFFFFFF), pa.array(n)],
                              ["lang", "gram", "n"])


def _model(counts: pa.Table, min_context: int) -> LanguageModel:
    names = counts["lang"].to_numpy(zero_copy_only=False).astype(str) if counts.num_rows else np.empty(0, str)
    languages, lang = np.unique(names, return_inverse=True)
    gram, n = counts["gram"].to_numpy().astype(np.int64), counts["n"].to_numpy().astype(np.float64)
    seen = np.unique(gram & 255)
    seen = seen[seen > 0]
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    follower = symbol[gram & 255]
    # The order -1 prediction: every byte value alike; symbol 0 stands for all values not seen.
    unseen = 256 - len(seen)
    odds = np.repeat(np.append(unseen, np.ones(len(seen)))[None, None] / 256, max(len(languages), 1), 0)
    tables, context, offset = [], np.zeros(1, np.int64), 0
    code = np.zeros(len(gram), np.int64)
    for order in range(4):
        if order:
            code += symbol[(gram >> (8 * order)) & 255] * size ** (order - 1)
        total = np.bincount(code, n, size ** order)
        # The context's newest symbol is the lowest digit, so its suffix is the code without the highest digit.
        shorter = np.arange(size ** order) % max(size ** (order - 1), 1)
        kept = np.flatnonzero(total >= (min_context if order else 0))
        if order:
            kept = kept[kept >= size ** (order - 1)]  # contexts that begin with an unseen byte are no longer than their suffix
        place = np.full(size ** order, -1, np.int64)
        place[kept] = np.arange(len(kept))
        parent = odds if not order else np.concatenate(tables, 1)[:, context[shorter[kept]]]
        at = place[code]
        use = at >= 0
        table = np.zeros((max(len(languages), 1), len(kept), size))
        for k in range(len(languages)):
            mine = use & (lang == k)
            cell = np.bincount(at[mine] * size + follower[mine], n[mine], len(kept) * size).reshape(-1, size)
            followers, distinct = cell.sum(1, keepdims=True), (cell > 0).sum(1, keepdims=True)
            escaped = np.where(cell > 0, 0, parent[k])
            escaped /= np.maximum(escaped.sum(1, keepdims=True), 1e-300)
            table[k] = np.where(followers > 0, (cell + distinct * escaped) / np.maximum(followers + distinct, 1), parent[k])
        if not len(languages):
            table[:] = parent
        tables.append(table)
        context = np.where(place >= 0, place + offset, context[shorter] if order else 0)
        offset += len(kept)
    odds = np.concatenate(tables, 1)
    odds[:, :, 0] /= max(unseen, 1)
    bits = -np.log2(np.maximum(odds, 1e-30)).astype(np.float32)
    return LanguageModel([str(x) for x in languages], symbol.astype(np.int32), size, context.astype(np.int32),
                         bits.reshape(len(bits), -1))


def code_lengths(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each text, by text and language."""
    symbol = model.symbol[data]
    context = _shifted(symbol, bounds, 1)
    for back in (2, 3):
        context += _shifted(symbol, bounds, back) * model.symbols ** (back - 1)
    cell = model.context[context] * np.int64(model.symbols) + symbol
    out = np.zeros((len(bounds) - 1, len(model.languages)))
    for k in range(len(model.languages)):
        sums = np.append(0.0, np.cumsum(model.bits[k][cell], dtype=np.float64))
        out[:, k] = sums[bounds[1:]] - sums[bounds[:-1]]
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(document, lang_pred, score): each row of ``docs`` as a struct, its language and how sure that is.

    ``score`` is the share of the predicted language in the probability that
    all languages give to the text.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text if the model knows no language;
    of languages that tie, the first in alphabetical order is taken.
    """
    schema = T.StructType([T.StructField("document", docs.schema), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, texts in document_slices(batches):
            bits = code_lengths(known, *utf8(texts))
            best = bits.argmin(1) if known.languages else np.zeros(len(texts), int)
            share = 1 / np.exp2(np.minimum(bits.min(1, initial=np.inf, keepdims=True) - bits, 0)).sum(1) if known.languages else best
            yield pa.record_batch([rows, pa.array([*known.languages, UNDETERMINED]).take(pa.array(best)),
                                   pa.array(share, pa.float64())], ["document", "lang_pred", "score"])

    found = docs.select(F.struct("*").alias("document")).mapInArrow(score, schema)
    letter = F.coalesce(F.col("document.text").rlike(r"\p{L}"), F.lit(False))
    return found.select("document", F.when(letter, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(letter, F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out)))
    return (found.select("document.doc_id", "lang_pred", "score")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
