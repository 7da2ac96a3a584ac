"""Nearest neighbours against a full comparison, and the pieces of the index."""

import numpy as np
from pyspark.sql import functions as F

from accesslake.llm import neighbours
from accesslake.llm.kdtree import KdTree, distances_to_boxes
from accesslake.llm.label_model import fit_label_model
from accesslake.llm.quotient_filter import CountingQuotientFilter


def test_recall_of_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 128)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((600, 16))
    vectors[100:300] = vectors[100]  # a third of all rows is one vector
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0] * 3), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    assert len(found) == 30 * 5
    hits = 0
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        best = np.lexsort((np.arange(len(vectors)), distances))[:5]
        own = own.sort_values("rank")
        assert np.allclose(own["score"], distances[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * len(found)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, F.lit(True)).count() == 0
    assert neighbours.nearest(spark.createDataFrame([(1, [1.0])], table.schema), F.lit(True)).count() == 0


def test_kd_tree_cells_hold_their_points():
    points = np.random.default_rng(2).standard_normal((500, 4))
    points[:50] = points[0]
    tree = KdTree(points, 4)
    cells = tree.cells(points)
    for point, cell in zip(points, cells, strict=True):
        assert distances_to_boxes(point, tree.low, tree.high)[cell] == 0


def test_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(3)
    parts = [draw.integers(0, 2**64, n, np.uint64) for n in (0, 1, 50, 400)]
    parts[2][:10] = parts[3][:10]
    merged = CountingQuotientFilter.merged([CountingQuotientFilter.of(p) for p in parts])
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints() == values).all() and (merged.counts == counts).all()
    assert set(merged.repeated()) == set(parts[3][:10])


def test_label_model_finds_the_reliable_labellers():
    draw = np.random.default_rng(4)
    truth = draw.random(20_000) < 0.2
    accuracy = [0.95, 0.9, 0.8, 0.6]
    votes = np.stack([np.where(draw.random(len(truth)) < a, truth, ~truth) for a in accuracy], axis=1).astype(int)
    votes[draw.random(votes.shape) < 0.1] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts)
    assert abs(model.share - 0.2) < 0.05
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.95
