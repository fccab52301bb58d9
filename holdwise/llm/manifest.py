"""Merkle manifest of a dataset: one hash for all rows, and for each row a proof that it is among them.

The rows of a group, in order, are the leaves of a tree in which every three
consecutive nodes are hashed to one until one node is left; the groups' nodes
are the leaves of a last tree of the same kind.

The place of a row in its group, written in base 3, names its path.  Blocks of
``3 ** LEVELS`` rows are rolled up by grouping one digit away after the other,
each time nesting the run's nodes in their parent; all of it happens inside one
partitioning by block.  The blocks' hashes, some hundreds of times fewer, are
rolled up in the same way.  A block is then opened from the top, each node
handing the hashes of its neighbours down, so proofs need no join by row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.sources.tables import saved
from holdwise.operators.ranking import rank_rows
from holdwise.sources.tables import read_table

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS
RESULTS = ("subroot", "root", "proof")
NO_STEPS = "array<struct<place: int, siblings: array<string>>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and the value; '-' for null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined_hash(hashes: Column) -> Column:
    """SHA-256 of an array of hexadecimal hashes in a row."""
    return F.sha2(F.array_join(hashes, ""), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root unless one of them was changed."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda node, step: joined_hash(F.concat(
        F.slice(step["siblings"], 1, step["place"]), F.array(node),
        F.slice(step["siblings"], step["place"] + 1, RUN))))


def proofs(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """``rows`` with subroot (of the row's group), root and proof.

    ``leaf`` names the column with each row's hash.  Rows of a group ascend by
    ``order`` and then by their hash, groups by name, null first.  ``proof`` has a
    step for each hash on the way to the root: the node's place in its run and
    the other nodes of the run.  Equal rows have proofs of their own.  All columns
    of ``rows`` are carried along, so leave out long ones; those named like a
    result are replaced.  An empty table gives an empty result.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in RESULTS]).alias("row")
    keyed = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                        F.struct(*[F.col(c) for c in order], F.col(leaf)).alias("key"), F.col(leaf).alias("hash"), payload)
    nodes = rank_rows(keyed, [F.col("key").asc()], ["tree"], "place").select("tree", F.col("place") - 1, "hash", "row")
    opened = _climb(nodes.toDF("tree", "place", "hash", "row"), _over_groups)
    return opened.select("row.*", "subroot", "root", "proof")


def _over_groups(subroots: DataFrame) -> DataFrame:
    """Steps from the groups' nodes (tree, hash) to the root."""
    nodes = (rank_rows(subroots, [F.col("tree").asc()], rank_col="number")
             .select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), "hash", F.struct("tree", F.col("hash").alias("subroot")).alias("row")))
    top = lambda roots: roots.select("tree", F.col("hash").alias("subroot"), F.col("hash").alias("root"), F.expr(f"CAST(array() AS {NO_STEPS})").alias("proof"))
    return _climb(nodes, top).select("row.tree", "row.subroot", "root", "proof")


def _climb(nodes: DataFrame, above_trees: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, place, hash, row) as (row, subroot, root, proof).

    ``above_trees`` gives subroot, root and further steps for the last node of each tree.
    """
    blocks = saved(_rolled_up(nodes), "manifest-blocks")
    tops = blocks.select("tree", F.col("block").alias("place"), "hash")
    if blocks.agg(F.max("block")).first()[0]:
        above = _climb(tops.withColumn("row", F.struct("tree", "place")), above_trees).select("row.*", "subroot", "root", "proof")
    else:
        above = above_trees(tops.select("tree", "hash")).withColumn("place", F.lit(0).cast("long"))
    above = above.withColumnRenamed("place", "block")
    return _opened(blocks.drop("hash").join(above, ["tree", "block"]))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row (tree, block, hash, node) for each block, its nodes nested in their parents."""
    digits = [f"digit{k}" for k in range(LEVELS)]
    level = nodes.select("tree", F.expr(f"place div {BLOCK}").alias("block"),
                         *[F.expr(f"CAST(place div {RUN ** k} % {RUN} AS INT)").alias(d) for k, d in enumerate(digits)],
                         "hash", F.col("row").alias("node")).repartition("tree", "block")
    for k, digit in enumerate(digits):
        higher = ["block", *digits[k + 1:]]
        run = level.groupBy("tree", *higher).agg(F.sort_array(F.collect_list(F.struct(digit, "hash", "node"))).alias("nodes"))
        # A first run of one node is the whole level: the tree has ended below it.
        ended = (F.size("nodes") == 1) & reduce(lambda a, b: a & b, [F.col(c) == 0 for c in higher])
        level = run.select("tree", *higher, F.when(ended, F.col("nodes")[0]["hash"]).otherwise(joined_hash(F.col("nodes.hash"))).alias("hash"),
                           F.struct(ended.alias("ended"), "nodes").alias("node"))
    return level


def _opened(blocks: DataFrame) -> DataFrame:
    """The rows in the blocks, with a step of proof for each level, lowest first."""
    level = blocks.select("node", "subroot", "root", "proof")
    for _ in range(LEVELS):
        hashes = F.col("node.nodes.hash")
        step = lambda place: F.array(F.struct(place.cast("int").alias("place"), F.filter(hashes, lambda _, k: k != place).alias("siblings")))
        below = F.transform("node.nodes", lambda node, place: F.struct(
            node["node"].alias("node"), F.when(F.col("node.ended"), F.col("proof")).otherwise(F.concat(step(place), F.col("proof"))).alias("proof")))
        level = level.select("subroot", "root", F.inline(below))
    return level.withColumnRenamed("node", "row")


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's leaf, proof and whether it is still as the manifest has it.

    To show what a proof detects, the documents whose doc_id has an even
    checksum are verified with the line breaks removed from their texts.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", row_hash(*fields, "text").alias("leaf"), row_hash(*fields, text).alias("found"))
    proven = proofs(leaves, "source", ["doc_id"], "leaf").withColumn("folded_root", folded("found", "proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", joined_hash(F.flatten("proof.siblings")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
