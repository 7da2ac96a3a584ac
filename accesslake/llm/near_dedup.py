"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. It follows several paths: at every level
a random order of all shingles picks the document's smallest one, and documents
with the same choice go on together. Two documents of similarity s stay together
for d levels with chance s^d. In nodes with few documents all are compared. Out
of a crowded node its documents follow as many paths again, by fresh orders, so
that a pair at the threshold is not lost with depth. A node that does not fall
apart is compared block against block. Every proposed pair is confirmed on the
full sets of both whole texts.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.llm.components import components
from accesslake.llm.shingles import mixed, shingle_sets
from accesslake.session import written

#: Levels of a path from one node to the next, and levels that the signature has orders for.
STEP, LEVELS = 2, 8
#: Documents that a node may hold to be compared in one go.
NODE = 1_000
#: Partners that a document proposes in one node at first.
PARTNERS = 2
_BLOCK = 1 << 14


def trees_for(similarity: float, recall: float) -> int:
    """Paths out of each node with which a pair of that similarity is compared with chance ``recall``, however deep its nodes are."""
    lost = (1 - recall) * STEP / LEVELS
    return math.ceil(math.log(lost) / math.log(1 - similarity**STEP))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """For ``size`` random orders of all shingles: the first shingle of the set, as 32 bits of its rank."""
    seeds = mixed(np.arange(1, size + 1, dtype=np.uint64))
    least = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(shingles), _BLOCK):
        ranks = (shingles[low:low + _BLOCK, None] ^ seeds) * (seeds | np.uint64(1))
        least = np.minimum(least, (ranks ^ (ranks >> np.uint64(32))).min(axis=0))
    return (mixed(least) >> np.uint64(32)).astype(np.uint32)


def describe(docs: DataFrame, words: int, trees: int) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set (null without shingles) and its signature."""

    def describe_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                sets = shingle_sets(rows["text"].to_pylist(), words)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                signatures = [signature(s, trees * LEVELS).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe_batch, "doc_id long, n_shingles long, digest binary, signature binary")


def branched(rows: DataFrame, trees: int, level: int, *columns: str) -> DataFrame:
    """Rows (parent, node, doc, group, columns): the documents of ``rows`` (node, doc, group, signature) follow ``trees`` paths out of their node."""
    choices = F.expr(f"substring(signature, 4 * (tree * {LEVELS} + {level}) + 1, {4 * STEP})")
    paths = rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    return paths.select(F.col("node").alias("parent"), F.xxhash64("node", "tree", choices).alias("node"), "doc", "group", *columns)


def _sized(rows: DataFrame) -> DataFrame:
    """``rows`` (parent, node, doc, group) of nodes with several groups, with their size, the ordered pairs of unlike groups, and the documents outside the largest one."""
    members = rows.groupBy("node", "group").agg(F.count("*").alias("members"))
    sizes = members.groupBy("node").agg(F.sum("members").alias("size"), F.sum(F.col("members") * F.col("members")).alias("alike"), F.max("members").alias("largest"))
    sizes = sizes.select("node", "size", (F.col("size") * F.col("size") - F.col("alike")).alias("unlike"), (F.col("size") - F.col("largest")).alias("outside")).where("unlike > 0")
    return rows.join(sizes, "node")


def blocks_together(rows: DataFrame) -> DataFrame:
    """Rows (node, doc, group) that bring every two documents of different groups together, from crowded nodes (node, doc, group).

    Large groups get blocks of their own, small ones share blocks. Every two
    blocks of a node become a node, unless both belong to the same group.
    """
    members = rows.groupBy("node", "group").agg(F.count("*").alias("members"))
    large = 4 * F.col("members") > NODE
    rest = members.groupBy("node").agg(F.sum(F.when(large, 0).otherwise(F.col("members"))).alias("rest"))
    number = F.when(large, F.pmod(F.xxhash64("doc"), F.ceil(4 * F.col("members") / NODE))).otherwise(
        F.pmod(F.xxhash64("group"), F.ceil(4 * F.col("rest") / NODE)))
    dealt = rows.join(members, ["node", "group"]).join(rest, "node").select(
        "node", "doc", "group", F.when(large, F.col("group")).alias("owner"), number.alias("number"))
    dealt = written(dealt.withColumn("block", F.xxhash64("node", F.coalesce("owner", F.lit(-1)), "number")), "near-blocks")
    blocks = dealt.select("node", "block", "owner").distinct()
    others = blocks.select("node", F.col("block").alias("other"), F.col("owner").alias("other_owner"))
    pairs = blocks.join(others, "node").where("block <= other and (owner is null or other_owner is null or owner <> other_owner)")
    pairs = pairs.select(F.xxhash64("node", "block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return pairs.join(dealt.select("block", "doc", "group"), "block").select(F.col("pair").alias("node"), "doc", "group")


def small_nodes(rows: DataFrame, sets: DataFrame, trees: int) -> DataFrame:
    """Rows (node, doc, group) of nodes small enough to compare all their documents, from ``rows`` (parent, node, doc, group).

    Crowded nodes branch on for as long as that at least halves the pairs to
    compare. The others are compared block against block, and so are nodes of one
    large group and few other documents, whose paths would multiply the group.
    """
    nodes = written(_sized(rows), "near-nodes")
    one_group = 4 * F.col("outside") <= NODE
    small = [nodes.where(F.col("size") <= NODE).select("node", "doc", "group")]
    whole = [nodes.where((F.col("size") > NODE) & one_group).select("node", "doc", "group")]
    crowded = nodes.where((F.col("size") > NODE) & ~one_group)
    for level in range(STEP, LEVELS, STEP):
        if crowded.isEmpty():
            break
        below = written(_sized(branched(crowded.join(sets.select("doc", "signature"), "doc"), trees, level)), "near-nodes")
        left = below.select("parent", "node", "unlike").distinct().groupBy("parent").agg(F.sum("unlike").alias("left"))
        parents = crowded.select(F.col("node").alias("parent"), "unlike").distinct().join(left, "parent", "left")
        split = written(parents.where("2 * coalesce(left, 0) <= unlike").select("parent"), "near-split")
        whole.append(crowded.join(split, F.col("node") == split["parent"], "left_anti").select("node", "doc", "group"))
        below = below.join(split, "parent", "left_semi")
        small.append(below.where(F.col("size") <= NODE).select("node", "doc", "group"))
        crowded = below.where(F.col("size") > NODE)
    whole.append(crowded.select("node", "doc", "group"))
    whole = written(functools.reduce(DataFrame.union, whole), "near-whole")
    if not whole.isEmpty():
        small.append(blocks_together(whole))
    return written(functools.reduce(DataFrame.union, small), "near-leaves")


def _groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """The rows of each key that has ``least`` or more, from batches in which equal keys follow each other."""

    def whole(table: pa.Table) -> Iterator[pa.Table]:
        keys = table[key].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        sizes = np.diff(np.r_[starts, len(keys)])
        return (table.slice(a, n) for a, n in zip(starts[sizes >= least].tolist(), sizes[sizes >= least].tolist(), strict=True))

    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            keys = table[key].to_numpy()
            others = np.flatnonzero(keys != keys[-1])
            last = int(others[-1]) + 1 if len(others) else 0
            yield from whole(table.slice(0, last))
            held = table.slice(last)
    if held:
        yield from whole(held)


def _look_similar(node: pa.Table, similarity: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For every two rows of a node: equal places of their signatures, and whether they may be similar and are not linked yet."""
    groups, sizes = node["group"].to_numpy(), node["n_shingles"].to_numpy()
    signatures = np.frombuffer(b"".join(node["signature"].to_pylist()), np.uint32).reshape(len(groups), -1)
    same = np.zeros((len(groups), len(groups)), np.int16)
    for choices in np.ascontiguousarray(signatures.T):
        same += choices[:, None] == choices
    near = (same >= least * signatures.shape[1]) & (groups[:, None] != groups)
    # sets of very different size cannot be similar
    near &= 100 * np.minimum(sizes[:, None], sizes) >= round(100 * similarity) * np.maximum(sizes[:, None], sizes)
    return same, near


def _by_node(leaves: DataFrame, *columns: str) -> DataFrame:
    return leaves.select("node", "doc", "group", *columns).repartition("node").sortWithinPartitions("node", "doc")


def propose(leaves: DataFrame, similarity: float, least: float) -> DataFrame:
    """The PARTNERS most similar partners of each document, as (node, doc, partner), from leaves (node, doc, group, signature, n_shingles).

    A node in which further pairs look similar has a row without partner.
    """
    partners = PARTNERS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _groups(batches, "node", least=2):
            same, near = _look_similar(node, similarity, least)
            best = np.argsort(np.where(near, -same, 1), axis=1, kind="stable")[:, :partners]
            rows, others = np.repeat(np.arange(len(near)), best.shape[1]), best.ravel()
            good = near[rows, others]
            rows, others = rows[good], others[good]
            near[rows, others] = near[others, rows] = False
            docs, rest = node["doc"].to_numpy(), [None] * int(near.any())
            pairs = [pa.array([*docs[i].tolist(), *rest], pa.int64()) for i in (rows, others)]
            yield pa.RecordBatch.from_arrays([pa.array([node["node"][0].as_py()] * len(pairs[0]), pa.int64()), *pairs], ["node", "doc", "partner"])

    return written(_by_node(leaves, "signature", "n_shingles").mapInArrow(compare, "node long, doc long, partner long"), "near-proposals")


def candidates(leaves: DataFrame, similarity: float, least: float) -> DataFrame:
    """Those rows (node, doc, group) of the leaves that look similar to a document of another group in their node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _groups(batches, "node"):
            found = node.filter(pa.array(_look_similar(node, similarity, least)[1].any(axis=1)))
            yield from found.select(["node", "doc", "group"]).to_batches()

    return written(_by_node(leaves, "signature", "n_shingles").mapInArrow(compare, "node long, doc long, group long"), "near-candidates")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of the sets have in common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    owners, columns = owners[several[columns]], (np.cumsum(several) - 1)[columns[several[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared, width = np.zeros((len(sets), len(sets))), 4096
    for low in range(0, int(several.sum()), width):
        part = slice(*np.searchsorted(columns, [low, low + width]))
        has = np.zeros((len(sets), min(width, int(several.sum()) - low)), np.float32)
        has[owners[part], columns[part] - low] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def compare_all(rows: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) between all groups of a node that similar documents join, from ``rows`` (node, doc, group).

    Every two documents of a node are compared on their full shingle sets.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _groups(batches, "node"):
            # a doc_id may have several rows
            node = node.take(pa.array(np.unique(node["doc"].to_numpy(), return_index=True)[1]))
            sets = shingle_sets(node["text"].to_pylist(), words)
            shared, sizes = _shared(sets), np.array([len(s) for s in sets])
            alike = 100 * shared >= round(100 * similarity) * (sizes[:, None] + sizes - shared)
            groups, ids = node["group"].to_numpy(), node["doc"].to_numpy()
            a, b = np.nonzero(alike & (groups[:, None] > groups))
            # one link for every two groups
            one = np.unique(np.stack([groups[a], groups[b]]), axis=1, return_index=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(ids[a[one]]), pa.array(ids[b[one]])], ["a", "b"])

    texts = rows.hint("merge").join(docs.select(F.col("doc_id").alias("doc"), "text"), "doc")
    return written(_by_node(texts, "text").mapInArrow(compare, "a long, b long"), "near-links")


def confirm(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` (doc, partner) whose full shingle sets are similar, as links (a, b).

    The text of each proposed partner travels to the document that proposed it,
    and the texts are compared as they arrive.
    """
    distinct = pairs.groupBy(F.least("doc", "partner").alias("low"), F.greatest("doc", "partner").alias("high")).agg(
        F.min("doc").alias("doc"))
    distinct = distinct.select("doc", (F.col("low") + F.col("high") - F.col("doc")).alias("partner"))
    wanted = distinct.union(distinct.select("doc", "doc").distinct())
    texts = written(wanted, "near-pairs").hint("merge").join(docs.select(F.col("doc_id").alias("partner"), "text"), "partner")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            linked = []
            for doc, partner, text in zip(batch["doc"].to_pylist(), batch["partner"].to_pylist(), batch["text"], strict=True):
                other = shingle_sets([text.as_py()], words)[0]
                if doc == partner:
                    own = other
                    continue
                shared = len(np.intersect1d(own, other, assume_unique=True))
                # in whole percents, so that ties are decided exactly
                if 100 * shared >= round(100 * similarity) * (len(own) + len(other) - shared):
                    linked.append((doc, partner))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], ["a", "b"])

    ordered = texts.repartition("doc").sortWithinPartitions("doc", F.col("partner") != F.col("doc"), "partner")
    return written(ordered.select("doc", "partner", "text").mapInArrow(compare, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The group of near-duplicates of every document of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (true for that document). Documents with the same shingle
    set are one document to the search. A document without words or without a doc_id is
    linked with nothing. Rows equal in doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    trees = trees_for(similarity, recall)
    described = written(describe(docs, words, trees), "near-sets")
    classes = written(described.where("digest is not null and doc_id is not null").groupBy("digest", "signature", "n_shingles").agg(F.min("doc_id").alias("doc")), "near-classes")
    sets = classes.select("doc", "signature", "n_shingles")
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / (trees * LEVELS))

    # at first few partners for each document, and only some of those in crowded nodes: that finds most groups
    paths = branched(sets.withColumns({"node": F.lit(0).cast("long"), "group": F.col("doc")}), trees, 0, "signature", "n_shingles")
    sizes = paths.groupBy("node").agg(F.count("*").alias("size"), F.min("doc").alias("centre"))
    crowds = written(sizes.where(F.col("size") > NODE).withColumnRenamed("node", "crowd"), "near-crowds")
    nodes = paths.join(crowds, F.col("node") == F.col("crowd"), "left")
    crowded = F.col("crowd").isNotNull()
    block = F.xxhash64("node", F.pmod(F.xxhash64("doc"), F.ceil(2 * F.col("size") / NODE)))
    proposed = propose(nodes.withColumn("node", F.when(crowded, block).otherwise(F.col("node"))), similarity, least)
    centres = nodes.where(crowded & (F.col("doc") != F.col("centre"))).select("doc", F.col("centre").alias("partner")).distinct()
    pairs = written(proposed.where("partner is not null").select("doc", "partner").union(centres), "near-partners")
    # only these documents can be similar to another: their texts are set apart once
    compared = pairs.select("doc").union(pairs.select("partner")).distinct()
    texts = written(docs.join(compared.hint("merge"), F.col("doc_id") == F.col("doc"), "left_semi"), "near-texts")
    links = confirm(pairs, texts, words, similarity)
    groups = components(links).withColumnRenamed("node", "node_id")

    # then all pairs of different groups in the nodes that hold more
    more = proposed.where("partner is null").select("node").union(crowds.select("crowd")).distinct()
    left = branched(sets.withColumns({"node": F.lit(0).cast("long"), "group": F.col("doc")}), trees, 0).join(more, "node", "left_semi").drop("group")
    left = left.join(groups, F.col("doc") == F.col("node_id"), "left").select("parent", "node", "doc", F.coalesce("component", "doc").alias("group"))
    similar = candidates(small_nodes(left, sets, trees).join(sets, "doc"), similarity, least)
    if not similar.isEmpty():
        groups = components(links.union(compare_all(similar, texts, words, similarity))).withColumnRenamed("node", "node_id")
    members = classes.join(groups, F.col("doc") == F.col("node_id"), "left").select(
        "digest", F.coalesce("component", "doc").alias("component_id"))
    joined = described.select("doc_id", "n_shingles", "digest").join(members, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, unchanged."""
    groups = near_duplicates(docs.select("doc_id", "text"), words, similarity)
    dropped = written(groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped")), "near-dropped")
    return docs.join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")
