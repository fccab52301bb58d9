"""Draws documents that resemble a target text collection (importance resampling on hashed n-grams).

Words and word pairs are hashed into buckets.  A bucket that is more frequent in
the target than in the documents speaks for a document; a document's weight is
the mean over its features.  Weights plus Gumbel noise, ranked, give a sample
without replacement in which likely documents are more frequent.

Texts are read in batches: a batch's texts are joined with a separator after
each, one pass of a regular expression finds all words, the separators' offsets
tell which text a word is in, and pairs that reach over a separator are masked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.sources.tables import saved
from holdwise.llm.text_arrays import lower_ascii, slices, utf8
from holdwise.operators.ranking import rank_rows
from holdwise.sources.tables import read_table

BUCKETS = 10_000
# A zero byte ends each text; zero bytes inside texts are made spaces, which words have neither.
END = b"\0"
# Letters and digits of ASCII after lower-casing, and every other character; or the end of a text.
WORD_OR_END = re.compile(rb"[0-9a-z\x80-\xff]+|\0")


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Words of a batch of texts, ends of texts among them, and the places of these ends."""
    texts = len(bounds) - 1
    joined = np.zeros(len(data) + texts, np.uint8)
    joined[np.arange(len(data)) + np.repeat(np.arange(texts), np.diff(bounds))] = np.where(data, lower_ascii(data), 32)
    words = WORD_OR_END.findall(joined.tobytes())
    return words, np.array([k for k, word in enumerate(words) if word == END], np.int64)


def features(data: np.ndarray, bounds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and of every pair of words that follow each other in a text."""
    words, ends = words_of(data, bounds)
    n = len(words)
    text = np.searchsorted(ends, np.arange(n))
    word = np.ones(n, bool)
    word[ends] = False
    pair = word[1:] & word[:-1]  # no end of a text between or among them
    single = np.fromiter(map(crc32, words), np.int64, n)
    # The checksum of a pair goes on from that of its first word and a space.
    spaced = map(crc32, repeat(b" "), single.tolist())
    double = np.fromiter(map(crc32, words[1:], spaced), np.int64, max(n - 1, 0))
    return np.concatenate([text[word], text[1:][pair]]), np.concatenate([single[word], double[pair]]) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features(*utf8(batch.column("text")), buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.toLocalIterator():  # one row for each bucket at most
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log likelihood that a feature of each bucket adds for the target; counts are smoothed by one."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document.

    ``weight`` is the floored mean gain of its features and ``score`` adds noise
    that depends on ``seed`` and doc_id alone.  A null or empty text has no
    features and weight 0, as has every text if both collections are empty.
    Rows with equal doc_id get equal noise.  Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, bucket = features(*utf8(batch.column("text")), buckets)
            n = np.bincount(text, minlength=batch.num_rows)
            # Sums of whole numbers stay exact in floating point up to 2**53.
            total = np.bincount(text, gain[bucket], batch.num_rows).astype(np.int64)
            weight = total // np.maximum(n, 1)
            noise = [_noise(h) for h in batch.column("draw").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array((n + 1) // 2), pa.array(n), pa.array(weight),
                                   pa.array(weight + np.array(noise, np.int64))],
                                  ["doc_id", "n_words", "n_features", "weight", "score"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", draw.alias("draw"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def _noise(draw: int) -> int:
    """Thousandths of Gumbel noise from 32 random bits."""
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))


def ranked_by_importance(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                         buckets: int = BUCKETS) -> DataFrame:
    """The columns of :func:`importance` and ``rank``, for every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn (rounded down), by descending score and ascending doc_id;
    their rank counts from 1, that of all others is null.
    """
    scored = saved(importance(docs, target, seed, buckets), "importance")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = rank_rows(scored.where(long_enough), [F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")])
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The drawn rows of ``docs``, all their columns unchanged.

    Rows that share a doc_id are drawn together if one of them is.
    """
    drawn = ranked_by_importance(docs, target, percent, least_words, seed).where("rank is not null")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a quarter is drawn to resemble the benchmark texts."""
    ranked = ranked_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
