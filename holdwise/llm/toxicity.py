"""Toxicity of documents and the sentences that cause it, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences and is toxic when
at least one of them is.  A sentence has the probability ``sigmoid(bias + sum
of of its words' weights)``; the document's is the noisy-or of its sentences,
``1 - product(1 - p)``.  Fitting the document's probability to its label tells
which sentences, and so which words, carry the toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.llm.text_arrays import (NOT_LETTERS, document_slices, lower_ascii, mix, slices, span_hashes, utf8, word_spans)
from holdwise.sources.tables import read_table

# Labelled documents to learn from, words kept as features, and the fewest documents that must have a word.
TRAINING_DOCUMENTS = 8000
WORDS = 1000
MIN_DOCUMENTS = 5
# Bytes of a word's beginning that are features of their own.
BEGINNINGS = (4, 6)
# Sentences less likely to be toxic than this don't add up: the likeliest of them stands for all.
WEAK = 0.05
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
SENTENCES = T.ArrayType(T.StructType([T.StructField("sentence", T.StringType()), T.StructField("score", T.DoubleType())]))


@dataclass
class ToxicityModel:
    """Hashes of the words that count, in ascending order, their weights and the bias of a sentence."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and sentence number of every word, hashes of its features, and the first sentence's number of each text.

    A word's features are the word and, to catch inflected forms, how it begins.
    """
    low = lower_ascii(data)
    starts, ends, text = word_spans(low, bounds, NOT_LETTERS)
    sentence = np.append(0, np.cumsum(SENTENCE_ENDS[data]))
    first = sentence[bounds] + np.arange(len(bounds))  # a text ends a sentence as well
    features = [span_hashes(low, starts, ends)]
    features += [span_hashes(low, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    return text, sentence[starts] + text, np.stack(features), first


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, _, word, _ = _words(*utf8(batch.column("text")))
        text, word = np.tile(text, len(word)), word.ravel()
        _, once = np.unique(mix(word + text.astype(np.uint64)), return_index=True)
        yield pa.record_batch([batch.column("toxic").take(pa.array(text[once])), pa.array(word[once].view(np.int64))],
                              ["toxic", "word"])


def _bags(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each document its label, its sentences and the known words in them."""
    for batch in slices(batches, "text"):
        text, sentence, word, first = _words(*utf8(batch.column("text")))
        order = np.argsort(np.tile(np.arange(len(text)), len(word)), kind="stable")
        text, sentence, word = (x[order] for x in (np.tile(text, len(word)), np.tile(sentence, len(word)), word.ravel()))
        at = np.minimum(np.searchsorted(words, word), len(words) - 1)
        known = words[at] == word
        ends = np.searchsorted(text[known], np.arange(batch.num_rows + 1))
        pick = lambda x: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.astype(np.int32)))
        yield pa.record_batch([batch.column("toxic"), pa.array(np.diff(first)), pick((sentence - first[text])[known]), pick(at[known])],
                              ["toxic", "sentences", "sentence", "word"])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, max_words: int = WORDS) -> ToxicityModel:
    """Fit the model to ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    Learns from at most ``max_documents`` labelled documents, chosen by a hash
    of doc_id; null labels are left out.  Words that are more frequent in toxic
    documents become features, the most telling ``max_words`` of them.  Without
    documents of both kinds every score is close to 0.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    bags = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    count = {row["toxic"]: row["n"] for row in bags.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = count.get(1, 0), count.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.array([2 ** 64 - 1], np.uint64), np.zeros(1), -12.0)
    found = (bags.mapInArrow(_document_words, "toxic int, word long").groupBy("word")
             .agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_DOCUMENTS))
    rate = F.col("n") / (toxic + clean)
    telling = (F.col("t") - toxic * rate) / F.sqrt(toxic * rate * (1 - rate) + 0.01)
    top = found.withColumn("z", telling).where("z > 2").orderBy(F.desc("z"), "word").limit(max_words).select("word").toArrow()
    words = np.sort(top["word"].to_numpy().astype(np.int64).view(np.uint64))
    if not len(words):
        return ToxicityModel(np.array([2 ** 64 - 1], np.uint64), np.zeros(1), -12.0)
    table = bags.mapInArrow(lambda b: _bags(b, words), "toxic int, sentences long, sentence array<int>, word array<int>").toArrow()
    return _fit(table, words)


def _fit(table: pa.Table, words: np.ndarray, steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> ToxicityModel:
    """Gradient descent (Adam) on the log likelihood of the documents' labels."""
    table = table.combine_chunks()
    y, sentences = table["toxic"].to_numpy() > 0, table["sentences"].to_numpy().astype(np.float64)
    lists = table["sentence"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    doc = np.repeat(np.arange(len(y)), sizes)
    key = doc * (int(sentences.max(initial=0)) + 1) + lists.flatten().to_numpy()
    word = table["word"].combine_chunks().flatten().to_numpy()
    bag, instance = np.unique(key, return_inverse=True)
    owner = bag // (int(sentences.max(initial=0)) + 1)
    plain = sentences - np.bincount(owner, minlength=len(y))  # sentences without any known word
    w = np.append(np.zeros(len(words)), -6.0)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(instance, w[word], len(bag)) + w[-1]
        p, rest = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-w[-1]))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)) + plain * np.log1p(-rest))
        pull = np.where(y, -clean / np.maximum(1 - clean, 1e-9), 1.0)  # derivative by each sentence's log odds, over its p
        of_word = np.bincount(word, (pull[owner] * p)[instance], len(words))
        gradient = np.append(of_word, (pull[owner] * p).sum() + (pull * plain).sum() * rest) / len(y)
        gradient[:-1] += decay * w[:-1] / 10
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(words, w[:-1], float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """(document, score, sentences): each row of ``docs`` as a struct, its toxicity and the sentences behind it.

    ``sentences`` are those whose own probability reaches ``threshold``, in
    text order.  Length alone does not raise a score: sentences below ``WEAK``
    count once.  A null text or one without words has score 0 and no sentence.
    """
    schema = T.StructType([T.StructField("document", docs.schema), T.StructField("score", T.DoubleType()),
                           T.StructField("sentences", SENTENCES)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_slices(batches):
            data, bounds = utf8(texts)
            text, sentence, word, first = _words(data, bounds)
            at = np.minimum(np.searchsorted(model.words, word), len(model.words) - 1)
            weight = np.where(model.words[at] == word, model.weights[at], 0.0).sum(0)
            new = np.flatnonzero(np.diff(sentence, prepend=-1))
            odds = (np.add.reduceat(weight, new) if len(new) else np.zeros(0)) + model.bias
            p = 1 / (1 + np.exp(-odds))
            owner = text[new]
            weak = p < WEAK
            likeliest = np.zeros(len(texts))
            np.maximum.at(likeliest, owner[weak], p[weak])
            harmless = np.log1p(-np.minimum(p, 1 - 1e-12)) * ~weak
            total = -np.expm1(np.bincount(owner, harmless, len(texts)) + np.log1p(-likeliest))
            found: list[list] = [[] for _ in range(len(texts))]
            ends = np.flatnonzero(SENTENCE_ENDS[data])
            for k in np.flatnonzero(p >= threshold):
                t, number = owner[k], sentence[new[k]] - owner[k]  # sentence ends before this sentence
                start = max(ends[number - 1] + 1 if number else 0, bounds[t])
                end = min(ends[number] + 1 if number < len(ends) else len(data), bounds[t + 1])
                found[t].append({"sentence": data[start:end].tobytes().decode().strip(), "score": float(p[k])})
            yield pa.record_batch([rows, pa.array(np.clip(total, 0, 1)),
                                   pa.array(found, pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())])))],
                                  ["document", "score", "sentences"])

    return docs.select(F.struct("*").alias("document")).mapInArrow(judge, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (score(docs, model).select("document.doc_id", "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
