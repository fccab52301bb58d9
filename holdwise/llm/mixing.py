"""Sampling rates that give a corpus chosen shares of domains which only a classifier can tell.

A logistic regression, learned from a labelled table, says how likely each
document belongs to each domain.  It weighs which stems a document has, so that
lacking the stems of one domain speaks for the others, and it is calibrated:
over the labelled documents the probabilities add up to the true counts.  Rates
for single documents are then fitted so that the expected tokens of every
domain match their targets: least squares by projected gradient, where each
step is one aggregation over the documents and rates below zero are set to zero.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.sources.tables import saved
from holdwise.sources.tables import read_table

# Labelled documents to learn from, traits kept as features, and leading characters that make a stem.
TRAINING_DOCUMENTS = 8000
TRAITS = 300
STEM_CHARS = 5
# A trait's counts must be this far from chance (chi square): with three domains 1 of 20,000 traits is so by accident.
TELLING = 20
# Weight of the penalty on large coefficients, and most steps of their fit.
RIDGE = 1.0
FIT_STEPS = 1000
# Steps of the descent; below 2 their length keeps it stable.
STEP = 1.6
ROUNDS = 30
TOLERANCE = 1e-3


_WORDS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _traits(docs: DataFrame, *keep: str) -> DataFrame:
    """The number of words and runs of punctuation of each text, and its traits: their stems and how often it repeats them."""
    words = F.coalesce(F.regexp_extract_all(F.lower("text"), F.lit(_WORDS), F.lit(0)), F.array().cast("array<string>"))
    counted = (docs.select(*keep, words.alias("words"))
               .select(*keep, F.size("words").alias("tokens"), F.array_distinct("words").alias("words")))
    uses = F.floor(2 * F.log2(F.greatest("tokens", F.lit(1)) / F.greatest(F.size("words"), F.lit(1))))
    # No stem has a space.
    return counted.select(*keep, "tokens", F.concat(F.transform("words", lambda word: F.substring(word, 1, STEM_CHARS)),
                                                    F.array(F.concat(F.lit("repeats "), uses.cast("string")))).alias("traits"))


def _among(names: list[str]) -> Column:
    """Those of the traits that are in ``names``, each once."""
    return F.array_intersect("traits", F.array(*map(F.lit, names)).cast("array<string>"))


def train(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[dict[str, list[float]], list[float]]:
    """Log odds that each telling trait adds to each of ``domains``, and their log odds without any.

    Learns from at most ``TRAINING_DOCUMENTS`` rows of ``labelled`` (doc_id,
    domain), chosen by a hash of doc_id; rows of other domains are left out.
    """
    chosen = (labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    sample = saved(_traits(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "domain"), "labelled-traits")
    n = [F.count(F.when(F.col("domain") == name, 1)).alias(f"n{k}") for k, name in enumerate(domains)]
    documents = sample.agg(*n).first()
    total = sum(documents)
    counts = (sample.select("domain", F.explode(F.array_distinct("traits")).alias("trait")).groupBy("trait")
              .agg(*n, F.count(F.lit(1)).alias("all")).where((F.col("all") >= 5) & (F.col("all") < total)))
    telling = sum((F.pow(F.col(f"n{k}") - F.col("all") * (d / total), 2) / (d / total) for k, d in enumerate(documents) if d), F.lit(0.0))
    telling = telling / (F.col("all") * (1 - F.col("all") / F.lit(float(max(total, 1)))))
    names = [r["trait"] for r in counts.where(telling > TELLING).orderBy(telling.desc(), "trait").limit(TRAITS).select("trait").collect()]
    rows = sample.select("domain", _among(names).alias("traits")).collect()
    # The first rows are one document without traits for each domain, so that none is impossible.
    has = np.zeros((len(domains) + len(rows), 1 + len(names)))
    has[:, 0] = 1
    place = {name: k for k, name in enumerate(names, 1)}
    for k, row in enumerate(rows, len(domains)):
        has[k, [place[x] for x in row["traits"]]] = 1
    weights = _regression(has, np.array([*range(len(domains)), *(domains.index(row["domain"]) for row in rows)]), len(domains))
    return dict(zip(names, weights[1:].tolist())), weights[0].tolist()


def _regression(has: np.ndarray, domain: np.ndarray, domains: int) -> np.ndarray:
    """Coefficients of a multinomial logistic regression; a fixed bound on the curvature makes every step an improvement."""
    true = np.eye(domains)[domain]
    weights = np.zeros((has.shape[1], domains))
    inverse = np.linalg.inv(has.T @ has / 2 + RIDGE * np.eye(has.shape[1]))
    for _ in range(FIT_STEPS):
        odds = has @ weights
        p = np.exp(odds - odds.max(axis=1, keepdims=True))
        step = inverse @ (has.T @ (true - p / p.sum(axis=1, keepdims=True)) - RIDGE * weights)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def posteriors(docs: DataFrame, weights: dict[str, list[float]], start: list[float]) -> DataFrame:
    """doc_id, tokens and p, an array with the probability of each domain, for every document."""
    rows = json.dumps([{"trait": name, "weights": w} for name, w in weights.items()])
    model = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<trait:string,weights:array<double>>>")))
    evidence = (_traits(docs, "doc_id").select("doc_id", "tokens", F.explode_outer(_among(list(weights))).alias("trait"))
                .join(F.broadcast(model), "trait", "left").groupBy("doc_id")
                .agg(F.max("tokens").alias("tokens"),
                     *[F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)).alias(f"w{k}") for k in range(len(start))]))
    log_odds = [F.col(f"w{k}") + x for k, x in enumerate(start)]
    best = F.greatest(*log_odds) if len(log_odds) > 1 else log_odds[0]
    shares = evidence.select("doc_id", "tokens", F.array(*[F.exp(x - best) for x in log_odds]).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return shares.select("doc_id", "tokens", F.transform("odds", lambda x: x / total).alias("p"))


def fit_rates(scored: DataFrame, targets: list[float]) -> Column:
    """A column of nonnegative rates for ``scored`` (tokens, p) so that ``sum(rate * tokens * p)`` is near ``targets``.

    Rates start at 1 and are moved by the domains' relative shortfalls.
    """
    rate: Column = F.lit(1.0)
    sums = [F.sum(F.col("tokens") * F.col("p")[k]) for k in range(len(targets))]
    have = [float(x or 0) for x in scored.agg(*sums).first()]
    scale = [max(x, 1e-9) for x in have]
    for _ in range(ROUNDS):
        step = [STEP * (want - x) / s for want, x, s in zip(targets, have, scale)]
        if max(abs(want - x) for want, x in zip(targets, have)) <= TOLERANCE * max(sum(targets), 1e-9):
            break
        rate = F.greatest(F.lit(0.0), rate + sum((F.col("p")[k] * s for k, s in enumerate(step)), F.lit(0.0)))
        sums = [F.sum(rate * F.col("tokens") * F.col("p")[k]) for k in range(len(targets))]
        have = [float(x or 0) for x in scored.agg(*sums).first()]
    return rate


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """doc_id, tokens, domains, rate and copies for every document of ``docs`` (doc_id, text).

    ``weights`` gives each domain's share of the tokens; their total stays as
    it is.  ``domains`` maps each domain to its probability.  ``copies`` is the
    rate rounded up or down by a hash of doc_id, so that it is right on average.
    Null and empty texts have no tokens and their domains' rates; a domain
    without labelled rows is taken to be rare.
    """
    names = sorted(weights)
    scored = saved(posteriors(docs, *train(docs, labelled, names)), "domain-shares")
    tokens = float(scored.agg(F.sum("tokens")).first()[0] or 0)
    rate = fit_rates(scored, [weights[name] / sum(weights.values()) * tokens for name in names])
    chance = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    return (scored.withColumn("rate", rate)
            .select("doc_id", "tokens", F.map_from_arrays(F.lit(names), "p").alias("domains"), "rate",
                    F.floor(F.col("rate") + chance).cast("int").alias("copies")))


# Domains of the labels table and their shares of the mixture.
WEIGHTS = {"good": 0.9, "poor": 0.07, "toxic": 0.03}


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of ``labels`` (doc_id, quality, toxic)."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for all documents that raise good text and hold back poor and toxic text."""
    return mix(read_table(spark, data_dir, "documents").select("doc_id", "text"),
               label_domains(read_table(spark, data_dir, "labels")), WEIGHTS)
