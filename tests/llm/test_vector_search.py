"""What the vector searches skip, and what they still find."""

import numpy as np
from pyspark.sql import functions as F

from tablewash.llm.hash_forest import HashForest, nearest_neighbours
from tablewash.llm.voronoi_search import cells_to_visit, top_inner_products


def test_forest_finds_most_neighbours_among_under_half_of_the_rows(spark):
    data = np.random.default_rng(5).normal(size=(2000, 64))
    data[1000:1004] = data[0]  # a few copies, fewer than are asked for
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = 0
    for query in range(0, 2000, 20):
        distance = ((data - data[query]) ** 2).sum(1)
        distance[query] = np.inf
        assert len(found[query]) == 10
        hits += len(found[query] & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 900
    compared = [len(own) for own in HashForest(data).candidates(data[20:120], 500)]
    assert np.mean(compared) < 1000


def test_cells_are_skipped_in_clustered_vectors(spark):
    """Sixteen tight clusters in directions of their own: a query needs few of their cells."""
    pick = np.random.default_rng(6)
    centres = np.eye(16) * 10
    data = np.repeat(centres, 50, axis=0) + pick.normal(size=(800, 16)) * 0.05
    whole = np.floor(64 * data)
    cell = np.arange(800) // 50
    radius = np.array([np.linalg.norm(whole[cell == c] - 64 * centres[c], axis=1).max() for c in range(16)])
    visits = cells_to_visit(whole[::20], 64 * centres, radius, np.full(16, 50), 20)
    assert visits.sum(1).max() == 1 and visits[np.arange(40), cell[::20]].all()

    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(table, F.col("vec_id") % 20 == 0).collect()}
    for query in range(0, 800, 20):
        score = (whole @ whole[query]).astype(int)
        order = [n for n in np.lexsort((np.arange(800), -score)) if n != query][:20]
        assert [found[query, rank] for rank in range(1, 21)] == [(n, score[n]) for n in order]
