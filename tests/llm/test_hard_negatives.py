"""Hard negatives against brute force over small vectors, odd ones among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm.hard_negatives import ColumnBlock, hard_negatives_job, highest, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, block string, positives string"


def brute_force(rows, anchors, positives=5, negatives=10):
    """Rows of the result for ``(id, vector, label)`` with whole-number components."""
    expected = []
    for anchor, vector, label in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(vector, other)), n, own) for n, other, own in rows if n != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, -s) for s, n, own in scored if own != label and 30 * -score <= 100 * -s <= 90 * -score][:negatives]
            expected += [(anchor, positive, rank, n, -score, s) for rank, (n, s) in enumerate(fits, 1)]
    return sorted(expected)


@pytest.mark.parametrize("rows_per_block", [50, 16_384])
def test_negatives_equal_brute_force(spark, rows_per_block):
    pick = np.random.default_rng(0)
    centres = pick.integers(0, 9, (6, 12))
    vectors = np.vstack([centres[pick.integers(0, 6, 400)] + pick.integers(-2, 3, (400, 12)), np.repeat(centres[:1], 60, axis=0)])
    rows = [(n, v.tolist(), int(pick.integers(0, 4)) if n % 3 else 1) for n, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0] * 12, None), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (904, [1.0], 1),
           (905, [float("inf")] * 12, 1), (None, [1.0] * 12, 1), (906, [], 2)]
    wide = [(n, [x + 0.5 for x in v], label) for n, v, label in rows]  # floor takes the half away
    table = spark.createDataFrame([(n, v and [None if x is None else float(x) for x in v], label, "b", "p")
                                   for n, v, label in wide + odd + wide[:20]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, scale=1.0, rows_per_block=rows_per_block)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, range(0, 1000, 10))


def test_bounds_shrink_the_candidates():
    """With a few strong components, most rows are dropped before all columns are read."""
    pick = np.random.default_rng(1)
    vectors = pick.normal(size=(2000, 64)) * np.where(np.arange(64) < 4, 100, 1)
    seen = []

    def possible(low, high):
        seen.append(len(low))
        return high >= highest(low, 5)

    found, score = ColumnBlock(np.arange(2000), np.zeros(2000), vectors).scan(vectors[0], np.arange(2000), possible)
    exact = vectors @ vectors[0]
    assert set(np.argsort(-exact)[:5]) <= set(found.tolist())
    assert np.allclose(score, exact[found])
    assert seen[2] < 400


def test_labels_of_a_table_are_moved_and_empty_tables_work(spark, tmp_path):
    pick = np.random.default_rng(2)
    rows = [(n, pick.normal(size=8).tolist(), int(n % 4)) for n in range(300)]
    schema = "vec_id bigint, embedding array<double>, label int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "some/embeddings.parquet"))
    moved = [(n, [int(np.floor(256 * x)) for x in v], (label + 1) % 10 if n % 7 == 0 else label) for n, v, label in rows]
    assert sorted(map(tuple, hard_negatives_job(spark, str(tmp_path / "some")).collect())) == brute_force(moved, (0, 100, 200))
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none/embeddings.parquet"))
    assert hard_negatives_job(spark, str(tmp_path / "none")).count() == 0
