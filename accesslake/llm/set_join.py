"""Similarity join of documents on their sets of word n-grams, with signature trees.

Documents are dealt out to many small trees: several times over, two random
orders of all n-grams pick a smallest one each, and documents with the same choice
share a tree. Similar documents agree in most choices, so they miss each other in all trees
with a chance below one in a million. Each tree is walked against itself, and
node pairs that cannot hold enough common n-grams are left out with all that is
below them. The pairs that remain are decided on the full sets of whole texts.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.llm.components import components
from accesslake.llm.near_dedup import compare_all, confirm, signature
from accesslake.llm.shingles import shingle_sets
from accesslake.llm.signature_tree import SignatureTree, bitmap
from accesslake.session import written

#: Bits of a document's bitmap.
BITS = 2048
#: Documents that one tree holds at most. The documents of a larger one are spread over several, every two of them together in one.
CROWD = 4_000
#: Chance for a pair at the threshold to share no tree.
MISSED = 1e-6


def _described(docs: DataFrame, words: int, trees: int) -> DataFrame:
    """doc_id, n_shingles, and digest, bitmap and trees of the set (null without shingles)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                sets = shingle_sets(rows["text"].to_pylist(), words)
                of = lambda make: [make(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(of(lambda s: hashlib.blake2b(s.tobytes(), digest_size=16).digest()), pa.binary()),
                     pa.array(of(lambda s: bitmap(s, BITS)), pa.binary()), pa.array(of(lambda s: signature(s, 2 * trees).view(np.int64)), pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bitmap", "choices"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, bitmap binary, choices array<long>")


def _dealt(sets: DataFrame) -> DataFrame:
    """``sets`` with a row for each tree (column tree) that the document goes to."""
    return sets.select(*(c for c in sets.columns if c != "choices"), F.posexplode("choices").alias("number", "choice")).withColumn(
        "tree", F.xxhash64("number", "choice")).drop("number", "choice")


def _walked(rows: DataFrame, find: Callable[[SignatureTree], np.ndarray], percent: int, columns: list[str]) -> DataFrame:
    """What ``find`` returns for each tree of ``rows`` (tree, doc, label, n_shingles, bitmap), as doc numbers in ``columns`` after the tree."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last tree so far, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            trees = table["tree"].to_numpy()
            last = int(np.searchsorted(trees, trees[-1]))
            yield search(table.slice(0, last))
            held = table.slice(last)
        if held is not None:
            yield search(held)

    def search(table: pa.Table) -> pa.RecordBatch:
        trees, docs, labels, sizes = (table[c].to_numpy() for c in ("tree", "doc", "label", "n_shingles"))
        starts = np.flatnonzero(np.r_[True, trees[1:] != trees[:-1]][:len(trees)])
        counts = np.diff(np.r_[starts, len(trees)])
        found = [np.zeros((0, len(columns) + 1), np.int64)]
        for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
            part = slice(start, start + count)
            words = np.frombuffer(b"".join(table["bitmap"].slice(start, count).to_pylist()), np.uint64).reshape(count, -1)
            rows = find(SignatureTree(words, sizes[part], labels[part], percent)).reshape(-1, len(columns))
            found.append(np.column_stack([np.full(len(rows), trees[start]), docs[part][rows]]))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found).T], ["tree", *columns])

    ordered = rows.select("tree", "doc", "label", "n_shingles", "bitmap").repartition("tree").sortWithinPartitions("tree", "doc")
    return ordered.mapInArrow(walk, ", ".join(f"{c} long" for c in ["tree", *columns]))


def _spread(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """``rows`` with the documents of ``crowded`` trees (crowd, own) dealt to trees of at most CROWD.

    Every two documents of different labels meet, but for those the rest of a
    crowded tree is set against the group ``own`` in blocks, so that a tree that is
    mostly one group does not multiply.
    """
    half = CROWD // 2
    inside = rows.join(crowded, F.col("tree") == F.col("crowd")).withColumn("is_own", F.col("label") == F.col("own"))
    blocks = lambda n: F.ceil(n / half).cast("int")
    parts = inside.groupBy("crowd").agg(blocks(F.count_if("is_own")).alias("own_blocks"), blocks(F.count_if(~F.col("is_own"))).alias("rest_blocks"))
    parts = parts.where("rest_blocks > 0")
    inside = inside.drop("crowd").join(parts, F.col("tree") == F.col("crowd"))
    block = F.pmod(F.xxhash64("doc"), F.when(F.col("is_own"), F.col("own_blocks")).otherwise(F.col("rest_blocks"))).cast("int")
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    met = lambda kind, a, b: F.xxhash64("tree", F.lit(kind), a, b)
    against = F.transform(upto(F.when(F.col("is_own"), F.col("rest_blocks")).otherwise(F.col("own_blocks"))),
                          lambda x: F.when(F.col("is_own"), met(0, F.col("block"), x)).otherwise(met(0, x, F.col("block"))))
    among = F.when(F.col("is_own"), F.array().cast("array<bigint>")).otherwise(
        F.transform(upto(F.col("rest_blocks")), lambda x: met(1, F.least(x, "block"), F.greatest(x, "block"))))
    dealt = inside.withColumn("block", block).withColumn("tree", F.explode(F.concat(against, among)))
    return rows.join(crowded, F.col("tree") == F.col("crowd"), "left_anti").unionByName(dealt.select(rows.columns))


def _texts_of(docs: DataFrame, *ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of the ``ids``. The ids are written first: while they are few, Spark sends them to the texts."""
    wanted = written(functools.reduce(DataFrame.union, ids).distinct().toDF("wanted"), "join-ids")
    return written(docs.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi"), "join-texts")


def similar_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_shingles (size of its set of ``words``-grams) and component_id.

    Two documents are linked when their sets have ``similarity`` of all their
    elements in common (to the percent); component_id is the smallest doc_id that links lead
    to. Equal sets are one to the search. Documents without words or without doc_id are linked
    with nothing. Rows equal in doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    percent = round(100 * similarity)
    trees = math.ceil(math.log(MISSED) / math.log(1 - similarity**2))
    described = written(_described(docs, words, trees), "join-sets")
    sets = described.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc"), *(F.first(c).alias(c) for c in ("n_shingles", "bitmap", "choices")))
    sets = written(sets, "join-classes")
    linked = lambda links: components(links).select(F.col("node").alias("member"), "component")
    labelled = lambda rows, groups: rows.join(groups, F.col("doc") == F.col("member"), "left").select(
        *rows.columns, F.coalesce("component", "doc").alias("label"))
    described_sets = sets.select("doc", "n_shingles", "bitmap")

    # most trees hold a single document, which has nothing to be compared with; the others are written, as several steps need them
    dealt = _dealt(sets.select("doc", "choices"))
    shared = dealt.groupBy(F.col("tree").alias("shared")).agg(F.count("*").alias("size"), F.min("doc").alias("centre")).where("size > 1")
    shared = written(shared, "join-shared")
    rows = written(dealt.join(shared, F.col("tree") == F.col("shared"), "left_semi"), "join-trees")

    # the documents of crowded trees are first compared with one of them
    crowded = shared.where(F.col("size") > CROWD).withColumnRenamed("shared", "crowd")
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    has_crowds = not crowded.isEmpty()
    if has_crowds:
        around = rows.join(crowded, F.col("tree") == F.col("crowd")).where("doc <> centre").select("doc", F.col("centre").alias("partner")).distinct()
        around = written(around, "join-around")
        links = written(confirm(around, _texts_of(docs, around.select("doc"), around.select("partner")), words, similarity), "join-first-links")
    groups = linked(links)
    rows = labelled(rows, groups)
    if has_crowds:
        own = crowded.join(groups, F.col("centre") == F.col("member"), "left").select("crowd", F.coalesce("component", "centre").alias("own"))
        rows = written(_spread(rows, written(own, "join-crowds")), "join-spread")
    # bitmaps are large and join the rows last
    found = written(_walked(rows.join(described_sets, "doc"), SignatureTree.links, percent, ["a", "b"]), "join-pairs")

    texts = _texts_of(docs, *(pairs.select(end) for pairs in (found, links) for end in "ab"))
    confirmed = confirm(found.select(F.col("a").alias("doc"), F.col("b").alias("partner")), texts, words, similarity)
    links = links.union(confirmed)
    groups = linked(links)

    # a pair that was refuted may have stood for others of its tree
    ends = lambda df: df.select("*", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    doubtful = written(ends(found).join(ends(confirmed).select("low", "high"), ["low", "high"], "left_anti").select(F.col("tree").alias("again")).distinct(), "join-doubts")
    if not doubtful.isEmpty():
        again = written(rows.select("tree", "doc").join(doubtful, F.col("tree") == F.col("again"), "left_semi"), "join-again")
        left = _walked(labelled(again, groups).join(described_sets, "doc"), SignatureTree.undecided, percent, ["doc"])
        left = written(labelled(left, groups).select(F.col("tree").alias("node"), "doc", F.col("label").alias("group")), "join-left")
        groups = linked(links.union(compare_all(left, texts, words, similarity)))
    members = sets.join(groups, F.col("doc") == F.col("member"), "left").select("digest", F.coalesce("component", "doc").alias("component_id"))
    return described.select("doc_id", "n_shingles", "digest").join(members, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
