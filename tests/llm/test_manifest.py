"""Merkle manifest against a plain tree.  All texts are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from holdwise.llm import manifest

SCHEMA = "doc_id long, source string, text string, root int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def test_every_row_folds_to_the_root_of_a_plain_tree(spark):
    sizes = {None: 4, "": 1, "a": 1500, "b": 729, "é": 28, "z": 3}  # one group is of several blocks, one fills its block
    rows = [(1000 * k + n, source, None if n % 5 == 0 else f"text {n}\n", 0) for k, (source, size) in enumerate(sizes.items()) for n in range(size)]
    rows += [rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_hash("doc_id", "source", "text"))
    found = (manifest.proofs(docs, "source", ["doc_id"], "leaf").withColumn("end", manifest.folded("leaf", "proof"))
             .withColumn("other", manifest.folded(F.sha2("leaf", 256), "proof")).collect())
    subroots = {source: plain_root([leaf(*r[:3]) for r in sorted((r for r in rows if r[1] == source), key=lambda r: r[0])]) for source in sizes}
    root = plain_root([subroots[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert all(r["leaf"] == leaf(r["doc_id"], r["source"], r["text"]) and r["subroot"] == subroots[r["source"]] for r in found)
    assert {r["root"] for r in found} == {r["end"] for r in found} == {root} and root not in {r["other"] for r in found}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(None, None, None, None)], SCHEMA).withColumn("leaf", manifest.row_hash("doc_id", "text"))
    row = manifest.proofs(one, "source", ["doc_id"], "leaf").first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("--") and row["proof"] == []
    assert manifest.proofs(one.limit(0), "source", ["doc_id"], "leaf").count() == 0
