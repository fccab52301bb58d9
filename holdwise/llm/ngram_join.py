"""Documents whose word n-gram sets are alike, found by partition-and-enumerate signatures.

Two sets with a Jaccard similarity of at least t differ in few elements, at
most (1-t)/(1+t) of their summed sizes.  Sets are put into bands of nearly
equal size; for each band the largest such difference k is known.  The domain
of elements is cut into k//2 + 1 + spare parts, so two similar sets differ by at
most one element in more than ``spare`` parts; such a part is cut again into
pieces, of which all but one must then be equal.  A signature is the content of
a part with one piece left out, so similar sets always share a signature and the
join is an equi-join that misses nothing.

Thin signatures, of almost no elements, tie unrelated sets together.  A set leaves
them out if at most ``spare`` of its parts have any: it then still shares a fuller
signature with every set like it.

Equal sets are one node from the start.  Groups of sets that share a signature
are first compared with one hub each; sets that are then still in different
components are compared with each other, in blocks of bounded size.  Each set has about two parity bits
for each element, each of which tells whether its part of the domain holds an
odd number.  Two sets differ in at least as many elements as parities, which
rules out nearly all pairs that are not alike before elements are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.operators.components import connected_components
from holdwise.sources.tables import saved
from holdwise.llm.text_arrays import lower_ascii, mix, shingles, slices, utf8
from holdwise.sources.tables import read_table

PIECES = 2
# Signatures of fewer than LEAST elements are thin.
LEAST = 3
# There is one spare part for each SPARE elements in which sets may differ.
SPARE = 16
# Sets of a signature group that are compared with each other in one piece of work.
BLOCK_SETS = 2000
# Pairs of sets compared at a time; few enough to stay in a core's cache.
COMPARED_PAIRS = 200_000
# Neighbouring words of parities that are joined for a first comparison.
JOINED_PARTS = 4
# Parity bits for each element of a set, at least; their number is a power of two.
PARITIES = 2


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when ``100 * intersection >= percent * union`` of their
    distinct shingles of ``width`` words (A-Z lower-cased, split at ASCII white
    space); ``component_id`` is the smallest doc_id reachable over links.  A
    text with fewer words is one shingle; a null text or one without words has
    no shingle and is linked with nothing.  Columns besides doc_id and text are
    ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    described = saved(docs.mapInArrow(lambda batches: _describe(batches, width),
                                      "doc_id long, n_shingles long, set_id long, parities array<long>"),
                      "shingle-sets")
    links = _links(docs, described, width, percent)
    components = connected_components(links, "a", "b")
    sets = (described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
            .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")))
    least = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = sets.join(least, "component").select("set_id", "component_id")
    full = described.where("n_shingles > 0").select("doc_id", "n_shingles", "set_id").join(named, "set_id")
    empty = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.select("doc_id", "n_shingles", "component_id").union(empty)


def bands(percent: int, largest: int) -> np.ndarray:
    """Smallest size of each band up to ``largest``; similar sets lie in one band or in neighbours."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first, np.int64)


def signatures(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and signature, sorted by set, of sets given as (set number, element hash)."""
    edges = bands(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    band = np.searchsorted(edges, sizes, "right")
    owners, found = [], []
    for up in (0, 1):  # a set signs for its own band and, with the sets just above it, for the next one
        top = edges[np.minimum(band + up, len(edges) - 1)] - 1
        most = 2 * top * (100 - percent) // (100 + percent)
        spare = most // SPARE
        parts = np.where((most > 0) & (sizes > 0), most // 2 + 1 + spare, 0)
        used = parts[text] > 0
        owner, h = text[used], mix(hashes[used])
        part = ((h >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        base = np.cumsum(parts) - parts
        cell = (base[owner] + part.astype(np.int64)) * PIECES + (h % np.uint64(PIECES)).astype(np.int64)
        cells = int(parts.sum()) * PIECES
        # Sums of both halves stay exact in floating point; together they are a sum modulo 2**64.
        h = mix(h)
        low = np.bincount(cell, (h & np.uint64(0xFFFFFFFF)).astype(np.float64), cells).astype(np.uint64)
        high = np.bincount(cell, (h >> np.uint64(32)).astype(np.float64), cells).astype(np.uint64)
        piece = (low + (high << np.uint64(32))).reshape(-1, PIECES)
        count = np.bincount(cell, minlength=cells).reshape(-1, PIECES)
        held = count.sum(1)
        owner = np.repeat(np.arange(len(sizes)), parts)
        label = ((band + up)[owner] << 32) + np.arange(len(owner)) - base[owner]
        thin = np.bincount(owner, held - count.max(1, initial=0) < LEAST, len(sizes))
        all_needed = (thin > spare)[owner]
        for left_out in range(PIECES):
            rest = piece.sum(1, dtype=np.uint64) - piece[:, left_out]
            telling = (held - count[:, left_out] >= LEAST) | all_needed
            signature = mix(rest + mix(label.astype(np.uint64) * np.uint64(PIECES) + np.uint64(left_out)))
            found.append(signature[telling])
            owners.append(owner[telling])
    owner, found = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    return owner[order], found[order]


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    offsets = np.zeros(n + 1, np.int32)
    np.cumsum(np.bincount(owner, minlength=n), out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1))))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _parities(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Parity bits of each set in words of 64; the upper bits of an element, which sort it, choose the word."""
    words = 1 << np.ceil(np.log2(np.maximum(sizes * PARITIES / 64, 1))).astype(np.int64)
    ends = np.cumsum(words)
    word = (ends - words)[text] + (((hashes >> np.uint64(32)) * words[text].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    out = np.zeros(int(ends[-1]), np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(first):
        out[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), first)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(out.view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size, number and parities of each document's set."""
    for batch in slices(batches, "text"):
        data, bounds = utf8(batch.column("text"))
        text, hashes = shingles(lower_ascii(data), bounds, width)
        sizes = np.bincount(text, minlength=batch.num_rows)
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(_set_ids(hashes, sizes)),
                               _parities(text, hashes, sizes)], ["doc_id", "n_shingles", "set_id", "parities"])


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Every signature of every set, once for the copies that one task reads."""
    seen: set[int] = set()
    for batch in slices(batches, "text"):
        data, bounds = utf8(batch.column("text"))
        text, hashes = shingles(lower_ascii(data), bounds, width)
        sizes = np.bincount(text, minlength=batch.num_rows)
        set_id = _set_ids(hashes, sizes)
        new = np.zeros(len(set_id), bool)
        for k, number in enumerate(set_id.tolist()):
            new[k] = number not in seen
            seen.add(number)
        owner, signature = signatures(text[new[text]], hashes[new[text]], np.where(new, sizes, 0), percent)
        yield pa.record_batch([pa.array(signature.view(np.int64)), pa.array(set_id[owner])], ["signature", "set_id"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, bounds = utf8(batch.column("text"))
        text, hashes = shingles(lower_ascii(data), bounds, width)
        yield pa.record_batch([batch.column("set_id"), _lists(text, hashes, batch.num_rows)], ["set_id", "shingles"])


def _links(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links (a, b) between different sets, enough to connect all that are connected."""
    signed = docs.select("text").mapInArrow(lambda batches: _sign(batches, width, percent),
                                             "signature long, set_id long")
    same = Window.partitionBy("signature")
    shared = (signed.repartition("signature").distinct()
              .select("set_id", F.count(F.lit(1)).over(same).alias("n"), F.bit_xor(F.xxhash64("set_id")).over(same).alias("members"))
              .where("n > 1"))
    # Copies of a text share many signatures; those with the same members are one group that counts ``times``.
    groups = saved(shared.groupBy(F.xxhash64("members", "n").alias("signature"), "set_id").agg(F.count(F.lit(1)).alias("times")),
                   "signature-groups")
    sketches = saved(described.join(groups.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
                          F.first("parities").alias("parities")), "set-sketches")

    by_hub = saved(_hub_pairs(groups, sketches, percent), "hub-pairs")
    linked = _alike(by_hub, docs, sketches, width, percent)
    components = connected_components(linked, "a", "b").withColumnRenamed("node", "set_id")
    placed = groups.drop("times").join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.expr(f"(count(*) - 1) div {BLOCK_SETS} + 1").alias("blocks"))
             .where("low <> high"))
    sharing = placed.join(apart.select("signature", "blocks"), "signature").join(sketches.drop("doc_id"), "set_id")
    # Every two blocks of a group meet once: block i has a row for each pair (i, j) and (j, i).
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("own")
    meetings = (sharing.select("signature", "set_id", "component", "size", "parities", "blocks", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("signature", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                        "set_id", "component", "size", "parities"))
    key = ["signature", "low", "high"]
    pairs = (meetings.repartition(*key).sortWithinPartitions(*key)
             .mapInArrow(lambda batches: _compare(batches, percent), "a long, b long").distinct())
    rest = saved(pairs.join(by_hub, ["a", "b"], "left_anti"), "pairs-apart")
    return linked.union(_alike(rest, docs, sketches, width, percent))


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of sets, in different components, of every run of rows with equal (signature, low, high) that may be alike."""
    open_run = None
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([x for x in (open_run, batch) if x is not None]).combine_chunks() if open_run or batch else None
        if table is None or not table.num_rows:
            continue
        key = np.stack([table[name].to_numpy() for name in ("signature", "low", "high")])
        starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
        ends = np.append(starts[1:], table.num_rows)
        rows = table.to_batches()[0]
        if batch is not None:  # the last run may go on in the next batch
            open_run, starts, ends = rows.slice(starts[-1]), starts[:-1], ends[:-1]
        found = [_alike_in_run(rows.slice(i, j - i), percent) for i, j in zip(starts, ends) if j - i > 1]
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _alike_in_run(rows: pa.RecordBatch, percent: int) -> np.ndarray:
    """Pairs (2, n) of set_ids of the rows, by their sizes, components and parities."""
    set_id, component, size = (rows.column(name).to_numpy() for name in ("set_id", "component", "size"))
    lists = rows.column("parities")
    words = lists.value_lengths().to_numpy().astype(np.int64)
    least = int(words.min())
    # The parity of neighbouring parts is that of their union: all sets are brought to the fewest parts among them.
    ends = np.cumsum(words)
    at = np.repeat(np.arange(len(words)) * least, words) + (np.arange(ends[-1]) - np.repeat(ends - words, words)) // np.repeat(words // least, words)
    parities = np.bitwise_xor.reduceat(lists.flatten().to_numpy().view(np.uint64), np.flatnonzero(np.diff(at, prepend=-1))).reshape(-1, least)
    # Parities of fewer, joined parts rule out most pairs at a fraction of the cost.
    rough = np.bitwise_xor.reduce(parities.reshape(len(words), -1, min(JOINED_PARTS, least)), axis=2).T.copy()
    step = max(COMPARED_PAIRS // len(words), 1)
    out = [np.empty((2, 0), np.int64)]
    for k in range(0, len(words), step):
        mine = slice(k, k + step)
        apart = np.zeros((len(words[mine]), len(words)), np.int32)
        for word in rough:
            apart += np.bitwise_count(word[mine, None] ^ word)
        most = (100 - percent) * (size[mine, None] + size) // (100 + percent)
        i, j = np.nonzero((component[mine, None] < component) & (apart <= most))
        most, i = most[i, j], i + k
        few = max(COMPARED_PAIRS // least, 1)
        for at in range(0, len(i), few):
            left, right = i[at:at + few], j[at:at + few]
            near = np.bitwise_count(parities[left] ^ parities[right]).sum(1, dtype=np.int64) <= most[at:at + few]
            out.append(np.stack([set_id[left[near]], set_id[right[near]]]))
    return np.concatenate(out, axis=1)


def _hub_pairs(groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each set with the hub of every signature it shares: the set that shares most with others.

    In a family of edited copies that is the text they were made from, or a
    copy close to it, so one comparison each ties most of the family together.
    """
    sharing = groups.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    ties = groups.join(sharing, "signature").groupBy("set_id").agg(F.sum(F.col("n") * F.col("times")).alias("ties"))
    hubs = (groups.join(ties, "set_id").groupBy("signature").agg(F.max(F.struct("ties", "set_id")).alias("hub"))
            .select("signature", F.col("hub.set_id").alias("hub_id")))
    pairs = (groups.join(hubs, "signature").where("set_id <> hub_id")
             .select(F.least("set_id", "hub_id").alias("a"), F.greatest("set_id", "hub_id").alias("b")).distinct())
    for end in ("a", "b"):
        side = sketches.select(F.col("set_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("size", "parities")])
        pairs = pairs.join(side, end)
    return pairs.where(_may_be_alike("a_", "b_", percent)).select("a", "b")


def _may_be_alike(left: str, right: str, percent: int) -> Column:
    """False if more parities differ than two sets of these sizes may have elements that only one of them has."""
    a, b = f"{left}parities", f"{right}parities"
    # The parity of two neighbouring parts is that of their union, which compares sets with twice as many parts.
    halved = "transform({1}, (x, k) -> x ^ {0}[2 * k] ^ {0}[2 * k + 1])"
    apart = (f"CASE WHEN size({a}) = size({b}) THEN zip_with({a}, {b}, (x, y) -> x ^ y) "
             f"WHEN size({a}) = 2 * size({b}) THEN {halved.format(a, b)} "
             f"WHEN size({b}) = 2 * size({a}) THEN {halved.format(b, a)} ELSE array(0L) END")
    return F.expr(f"100 * least({left}size, {right}size) >= {percent} * greatest({left}size, {right}size) AND "
                  f"{100 + percent} * aggregate({apart}, 0, (n, x) -> n + bit_count(x)) <= {100 - percent} * ({left}size + {right}size)")


def _alike(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, by their elements."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # Saved, so that the size of this side is known when the texts are fetched.
    chosen = saved(sketches.join(needed, "set_id", "left_semi").select("set_id", "doc_id"), "compared-documents")
    sets = saved(docs.join(chosen, "doc_id").select("set_id", "text")
                 .mapInArrow(lambda batches: _sets(batches, width), "set_id long, shingles array<long>"), "sets")
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b"))
    common = F.size(F.array_intersect("left", "right"))
    return saved(both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"), "links")


def near_copies_of_three_word_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents with at least 90 % of their 3-word shingles in common."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)
