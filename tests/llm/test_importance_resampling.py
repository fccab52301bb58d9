"""Importance resampling against a plain calculation.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from holdwise.llm import importance_resampling as resampling

SCHEMA = "doc_id long, text string, rank string"


def plain_features(text: str | None) -> list[int]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_ranks(docs: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    s, t = (Counter(f for text in texts for f in plain_features(text)) for texts in (docs.values(), target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    out = {}
    for doc_id, text in docs.items():
        found = plain_features(text)
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    long_enough = sorted((k for k, v in out.items() if v[0] >= 39), key=lambda k: (-out[k][2], k))
    ranks = {k: n + 1 for n, k in enumerate(long_enough[:len(long_enough) // 4])}
    return {k: (*v, ranks.get(k)) for k, v in out.items()}


def test_ranks_equal_a_plain_calculation(spark):
    some = random.Random(5)
    texts = [" ".join(some.choices(["Kota", "desa", "pasar", "Ärger", "été", "x1", "-", "\x00", "日本"], k=some.randint(0, 80))) for _ in range(120)]
    docs = dict(enumerate([None, "", " ", "A", "w" * 5000, "a\x00b", *texts]))
    target = ["desa pasar desa", None, "", "ärger Kota kota"]
    table = spark.createDataFrame([(k, v, "own") for k, v in docs.items()], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.ranked_by_importance(table, wanted).collect()
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found} == plain_ranks(docs, target)
    drawn = {r["doc_id"] for r in found if r["rank"] is not None}
    assert {(r["doc_id"], r["rank"]) for r in resampling.resample(table, wanted).collect()} == {(k, "own") for k in drawn} and drawn


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", None), (1, "a b", None)], SCHEMA)
    assert resampling.ranked_by_importance(none, some).count() == 0
    found = resampling.ranked_by_importance(some, none.select("text")).collect()
    assert [r["weight"] for r in found] == [math.floor(1000 * math.log(10006 / 30000))] * 2
