"""Exact top-k search by inner product, pruned with Voronoi cells.

Every vector belongs to the cell of its nearest pivot. A cell's summary, its size
and the largest distance r to its pivot p, bounds the score of all its members x
for a query q: q.p - |q| r <= q.x <= q.p + |q| r. The lower bounds of enough
members give a score that the k best reach at least; cells whose upper bound is
below it are never visited. Large cells are split into blocks by a hash, so a
frequent vector doesn't overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file
from .common import extended
from .vector_blocks import Answer, best, matrix, search_blocks, usable


def cells_to_visit(queries: np.ndarray, pivots: np.ndarray, radius: np.ndarray, size: np.ndarray, k: int) -> np.ndarray:
    """For each query and cell, whether one of the ``k`` best other vectors can be inside."""
    middle = queries @ pivots.T
    reach = np.linalg.norm(queries, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-6
    order = np.argsort(reach - middle, axis=1)  # highest lower bound first
    low = np.take_along_axis(middle - reach, order, axis=1)
    enough = np.cumsum(size[order], axis=1) > k  # one more, as the query may be among them
    at = enough.argmax(1)
    sure = np.where(enough.any(1), low[np.arange(len(low)), at], -np.inf)
    return (middle + reach >= sure[:, None]) & (size > 0)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, pivots: int = 16,
                       rows_per_block: int = 16_384, column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's highest inner products of floor(``scale`` * component).

    Queries are the rows of ``vectors`` (``vec_id`` and ``column``) for which
    ``is_query`` holds; a row is no result for its own id. Ties go to smaller ids.
    Scores are exact below 2**53.
    """
    rows = usable(vectors, column, allow_zero=True)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    chosen = rows.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(pivots).collect()
    if not chosen:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("bigint").alias("score"))
    centres = np.array([row["vector"] for row in chosen])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch)
                distance = np.stack([np.sqrt(((own - centre) ** 2).sum(1)) for centre in centres], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(distance.argmin(1).astype(np.int32)), pa.array(distance.min(1))],
                    names=[*batch.schema.names, "cell", "distance"])

    placed = rows.mapInArrow(assign, extended(rows, cell="int", distance="double"))
    size, radius = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for cell, n, far in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("distance")).collect():  # one row a pivot
        size[cell], radius[cell] = n, far
    parts = np.maximum(1, -(-size // rows_per_block))
    first = np.cumsum(parts) - parts

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, cell = np.nonzero(cells_to_visit(matrix(batch), centres, radius, size, k))
                row, cell = np.repeat(row, parts[cell]), np.repeat(cell, parts[cell])
                new = np.concatenate([[True], (row[1:] != row[:-1]) | (cell[1:] != cell[:-1])])
                start = np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
                block = first[cell] + np.arange(len(row)) - start
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns),
                                                  pa.array(block.astype(np.int32))], names=[*batch.schema.names, "block"])

    at = lambda values: F.get(F.array(*[F.lit(int(v)) for v in values]), F.col("cell"))
    data = placed.withColumn("block", (at(first) + F.pmod(F.xxhash64("vec_id"), at(parts))).cast("int"))
    queries = rows.filter(is_query)
    queries = queries.mapInArrow(visit, extended(queries, block="int"))

    def build(ids: np.ndarray, block: np.ndarray):
        def answer(asking: np.ndarray, queries: np.ndarray) -> Answer:
            scores = queries @ block.T
            cost = np.where(asking[:, None] == ids, np.inf, -scores)
            row, found = best(cost, ids, k)
            return row, ids[found], scores[row, found].astype(np.int64)
        return answer

    return search_blocks(data, queries, k, "bigint", F.desc, build)


def top_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest integer inner products for every twentieth embedding."""
    return top_inner_products(read_table_file(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
