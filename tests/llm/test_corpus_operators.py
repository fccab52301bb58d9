"""Corpus operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

import os
import random
import resource

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdwise.llm import (chat_format, decontamination, fingerprints, language_id, mixing, ngram_join, sharding, token_files,
                          toxicity, url_filters)
from holdwise.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, score double"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "ter", "sa") for b in ("ra", "ben", "dok", "li", "pus", "to")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies with edits, repeated, null, empty and long texts, and a column named like a result."""
    rows = [(k, prose(k, 60), "xx", 1.0) for k in range(12)]
    rows += [(20, prose(0, 60), "xx", None), (21, prose(0, 60) + " end", None, 1.0), (22, None, "xx", 1.0), (23, "", None, 1.0),
             (24, " \t\n", "xx", 1.0), (25, "a", "yy", 1.0), (26, prose(5, 30000), "xx", 1.0), (27, "a", "yy", 1.0)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_join_links_what_brute_force_links(docs, none):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs, 3, 90).collect()}
    sets = {}
    for r in docs.collect():
        w = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()
    for a, s in sets.items():
        linked = [b for b, t in sets.items() if s and t and 100 * len(s & t) >= 90 * len(s | t)]
        assert found[a] == (len(s), min(linked, default=a))
    assert ngram_join.similar_documents(none).count() == 0


@pytest.mark.parametrize("percent", [70, 80, 90])
def test_sets_at_the_threshold_share_a_signature(percent):
    random_ = np.random.RandomState(percent)
    for _ in range(1500):
        union = random_.randint(2, 400)
        apart = union * (100 - percent) // 100
        left = random_.randint(0, apart + 1)
        values = random_.randint(0, 2 ** 62, union).astype(np.uint64)
        a, b = values[left:], np.concatenate([values[:left], values[apart:]])
        sizes = np.array([len(a), len(b)])
        owner, found = ngram_join.signatures(np.repeat([0, 1], sizes), np.concatenate([a, b]), sizes, percent)
        assert apart == 0 or set(found[owner == 0].tolist()) & set(found[owner == 1].tolist())


def test_pipeline_finds_near_copies_that_share_thin_signatures_only(spark):
    words = [f"1960w{k}" for k in range(69)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:56]))], "doc_id long, text string")  # 52 of 65 shingles
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()] == [1]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (None, 5)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert {found[k] for k in range(21)} == {0} and {found[k] for k in range(100, 130)} == {100} and found[200] == 200


def test_fingerprints(docs):
    rows = {r["doc_id"]: r["print"] for r in fingerprints.with_fingerprint(docs, "text", "print").collect()}
    assert rows[0] == rows[20] and rows[25] == rows[27] and rows[22] == rows[23] == rows[24] == []
    both = docs.sparkSession.createDataFrame([(rows[0], rows[21], rows[1], [])], "a array<long>, b array<long>, c array<long>, d array<long>")
    near, far, empty, same = both.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c"),
                                         fingerprints.likeness("a", "d"), fingerprints.likeness("d", "d")).first()
    assert near > 0.8 and far < 0.1 and empty == 0 and same == 1


def test_benchmark_passages_are_found_with_edits(spark, none):
    item = prose(77, 30)
    edited = item.replace("e", "E", 3)[:100] + "x" + item[100:]
    rows = [(1, prose(1, 50) + " " + item + " " + prose(2, 50)), (2, prose(3, 40) + "\n" + edited), (3, prose(4, 90)), (4, None), (5, "")]
    bench = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    leaks = {r["document"]["doc_id"]: [x["item_id"] for x in r["leaks"]]
             for r in decontamination.flag_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert leaks == {1: [9], 2: [9], 3: [], 4: [], 5: []}
    assert decontamination.flag_leaks(none, bench).count() == 0


def test_quotes_of_part_of_a_long_benchmark_item_are_found(spark):
    item = prose(78, 90)
    rows = [(k, f"{prose(k, 30)} {item[k:k + 80]} {prose(k + 1, 30)}") for k in range(0, len(item) - 80, 17)]
    flagged = decontamination.flag_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert len(rows) > 10 and all([x["item_id"] for x in r["leaks"]] == [9] for r in flagged.collect())


def test_conversations_read_back_exactly(spark):
    texts = ["\\### user: </turn> ok", "### ### </turn", "\\", "", None, "é\n# x"]
    rows = [(1, k, ["user", "assistant", "a:b\\"][k % 3], t, 0) for k, t in enumerate(texts)] + [(2, 0, None, "x", 0)] * 2
    out = {r["conv_id"]: r for r in chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mask int")).collect()}
    read = chat_format.read_turns(out[1]["formatted"].encode())
    assert read == [(r[2].encode(), (r[3] or "").encode()) for r in rows[:6]]
    raw = out[1]["formatted"].encode()
    assert [chat_format.unescape(raw[s["start"]:s["start"] + s["length"]]).decode() for s in out[1]["mask"]] == [texts[1], ""]
    assert out[2]["n_turns"] == 2 and out[2]["mask"] == []


def test_tokens_equal_the_tokenizer(spark, docs, scratch):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    odd = ["it's  two\n\nlines \u00a0 x", "a\u2003b é è. \n c", "'s 12 3.4!! ", "<|endoftext|> x"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 50)), "doc_id long, text string"))
    tokenizer, start = Tokenizer.from_str(content), 0
    for encoding in ("dictionary", "delta"):
        token_files.write_tokens(rows, content, f"{scratch}/{encoding}", encoding=encoding)
        found = {r["doc_id"]: r for r in token_files.read_tokens(spark, f"{scratch}/{encoding}").collect()}
        start = 0
        for r in rows.orderBy("doc_id").collect():
            ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [token_files.END_OF_TEXT]
            assert (found[r["doc_id"]]["start"], found[r["doc_id"]]["tokens"]) == (start, ids)
            start += len(ids)


def test_shards_are_balanced_and_keep_equal_texts_together(docs, none):
    sizes = np.random.RandomState(1).randint(1, 1000, 500)
    loads = np.bincount(sharding.partition_sizes(sizes, 16), sizes)
    assert loads.max() - loads.min() <= 2
    rows = sharding.shard_documents(docs, 4).collect()
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert shard[0] == shard[20] and shard[25] == shard[27] and shard[22] == shard[23]
    for k in set(shard.values()):
        assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))
    assert sharding.shard_documents(none).count() == 0


def test_language_and_toxicity_on_odd_rows(docs, none):
    found = {r["document"]["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert found[0] == "xx" and found[22] == found[23] == found[24] == "und" and len(found) == docs.count()
    assert language_id.identify(docs, language_id.train(none)).where("lang_pred <> 'und'").count() == 0
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert toxicity.score(docs, toxicity.train(docs, labels)).where("score >= 0.5").count() == 0


def test_held_out_accuracy(spark, data_root):
    data = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    right = language_id.document_languages(spark, data).where("held_out").join(truth, "doc_id")
    assert right.where("lang = lang_pred").count() > 0.95 * right.count()
    right = toxicity.document_toxicity(spark, data).where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    assert right.where("toxic = predicted").count() > 0.9 * right.count()


def test_offending_sentence_is_located(spark):
    rows = [(k, f"{prose(k, 9)}. {prose(k + 500, 5)} {'vilebad' if k % 3 == 0 else 'good'} thing. {prose(k + 900, 9)}.") for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    for r in toxicity.score(docs, model).collect():
        toxic = r["document"]["doc_id"] % 3 == 0
        assert (r["score"] >= 0.5) == toxic and all("vilebad" in s["sentence"] for s in r["sentences"]) and bool(r["sentences"]) == toxic


def test_rates_reach_the_targets(spark, none):
    scored = spark.createDataFrame([(10, [0.9, 0.1])] * 50 + [(30, [0.2, 0.8])] * 20, "tokens long, p array<double>")
    rate = mixing.fit_rates(scored, [800.0, 300.0])
    got = scored.agg(*[F.sum(rate * F.col("tokens") * F.col("p")[k]) for k in (0, 1)]).first()
    assert abs(got[0] - 800) < 5 and abs(got[1] - 300) < 5
    assert mixing.mix(none, none.select("doc_id", F.lit("a").alias("domain")), {"a": 1, "b": 2}).count() == 0


def test_mixture_has_the_true_shares_and_keeps_good_documents(spark):
    """Plain documents are good: only what they lack tells them from those with made-up junk and insults."""
    marks = {"good": [], "poor": ["%%%", "$$$", "###"], "toxic": ["zugro", "vexli", "quorp"]}
    rows = []
    for k in range(2000):
        domain = "toxic" if k % 10 == 0 else "poor" if k % 10 < 3 else "good"
        rows.append((k, f"{prose(k, 80)} {' '.join(random.Random(k).sample(marks[domain], 2) if marks[domain] else [])}", domain))
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix(table.select("doc_id", "text"), table.where("doc_id < 1000").select("doc_id", "domain"), mixing.WEIGHTS)
    tokens = dict.fromkeys(marks, 0.0)
    for r in mixed.join(table, "doc_id").collect():
        tokens[r["domain"]] += r["rate"] * r["tokens"]
        assert r["domain"] != "good" or r["rate"] >= 1
    assert all(abs(tokens[name] / sum(tokens.values()) - share) < 0.03 for name, share in mixing.WEIGHTS.items())


def test_verdicts_reach_aliases(spark):
    pages = [(1, "http://A.good.com/x"), (2, "https://other.org/y#z"), (3, "http://bad.net/q"), (4, "http://mirror.org/q"), (5, None), (6, "x")]
    links = [("http://other.org/y", "https://a.good.com/x"), ("http://other.org/y", "http://bad.net/q?"), ("http://mirror.org/q", "http://bad.net/z"), (None, "x://y")]
    rules = [("com", "/", "allow"), ("bad.net", "/", "block")]
    out = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filters.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(links, "from_url string, to_url string"), rules).collect()}
    assert out == {1: ("a.good.com", "com/", "allow"), 2: ("other.org", None, "allow"), 3: ("bad.net", "bad.net/", "block"),
                   4: ("mirror.org", None, "block"), 5: ("", None, "allow"), 6: ("", None, "allow")}


def test_relative_links_lead_to_their_pages(spark):
    page = "http://a.example/x/y/one.html?p=1"
    targets = {"two.html": "http://a.example/x/y/two.html", "//b.example/p": "http://b.example/p", "/q/./r": "http://a.example/q/r",
               "../up?u=http://c.example/": "http://a.example/x/up?u=http://c.example/", "../../../..": "http://a.example/",
               "?p=2": "http://a.example/x/y/one.html?p=2", "#top": page, "https://d.example": "https://d.example"}
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{t}">') for t in targets], "url string, html string")
    assert sorted(r["to_url"] for r in url_filters.declared_links(pages).collect()) == sorted(targets.values())


def test_links_without_an_address_join_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://good.example/"), (2, "http://bad.example/x"), (3, "http://other.example/")],
                                  "page_id long, url string")
    links = spark.createDataFrame([("http://good.example/", "mailto:a"), ("http://other.example/", "b.html"),
                                   ("http://other.example/", "http://bad.example/x"), ("c", "http://bad.example/x")],
                                  "from_url string, to_url string")
    rules = [("good.example", "/", "allow"), ("bad.example", "/", "block")]
    assert {r["page_id"]: r["verdict"] for r in url_filters.judge_urls(pages, links, rules).collect()} == {1: "allow", 2: "block", 3: "block"}


def test_parities_keep_every_pair_that_is_alike():
    random_ = np.random.RandomState(4)
    base = random_.randint(0, 2 ** 62, 400).astype(np.uint64)
    sets = [np.sort(np.unique(np.concatenate([base[k:], random_.randint(0, 2 ** 62, random_.randint(0, 90)).astype(np.uint64)]))) for k in range(0, 80, 2)]
    sizes = np.array([len(x) for x in sets])
    parities = ngram_join._parities(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) << np.uint64(2), sizes)
    rows = pa.record_batch([pa.array(np.arange(len(sets))), pa.array(np.arange(len(sets))), pa.array(sizes), parities],
                           ["set_id", "component", "size", "parities"])
    found = {tuple(sorted(pair)) for pair in ngram_join._alike_in_run(rows, 80).T.tolist()}
    shared = lambda a, b: len(np.intersect1d(sets[a], sets[b]))
    alike = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
             if 100 * shared(a, b) >= 80 * (sizes[a] + sizes[b] - shared(a, b))}
    assert alike and alike <= found and len(found) < len(sets) * (len(sets) - 1) / 2


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    passage = prose(99, 90)
    rows = [(k, f"{passage} {prose(1000 + k // 2, 12)} x{k}") for k in range(60)]
    found = dict(r[::2] for r in ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 88).collect())
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (text.split() for _, text in rows)]
    alike = [[100 * len(a & b) >= 88 * len(a | b) for b in sets] for a in sets]
    component = list(range(60))
    for _ in range(60):
        component = [min(component[b] for b in range(60) if alike[a][b]) for a in range(60)]
    assert found == dict(enumerate(component)) and 1 < len(set(component)) < 60


def test_long_runs_of_a_character_are_searched_in_bounded_memory():
    items = pa.table({"item_id": [1, 2], "text": ["-" * 240, "=-" * 60]})
    known = decontamination.index_passages(items)
    for text, found in (("-" * 1_000_000, {1}), ("=-" * 20_000, {2}), ("-" * 40 + " " + "+" * 500, set())):
        data, bounds = decontamination.normal(pa.array([text]))
        assert {item for _, item, *_ in decontamination._verified(data, bounds, known)} == found
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss < 2_000_000  # KB


def test_length_alone_makes_no_text_toxic(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    docs, labels = read("documents").select("doc_id", "text"), read("labels")
    model = toxicity.train(docs, labels)
    scored = toxicity.score(docs.join(labels.where("toxic = 1"), "doc_id").select("text"), model)
    worst = scored.selectExpr("explode(sentences) AS s").orderBy("s.score", ascending=False).first()["s"]["sentence"]
    plain = "The sun is warm today. " * 20_000
    rows = spark.createDataFrame([(1, plain), (2, f"{plain}{worst} {plain}")], "doc_id long, text string")
    found = {r["document"]["doc_id"]: (r["score"], [s["sentence"] for s in r["sentences"]]) for r in toxicity.score(rows, model).collect()}
    assert found[1][0] < 0.1 and found[1][1] == [] and found[2][0] > 0.5 and found[2][1] == [worst]
