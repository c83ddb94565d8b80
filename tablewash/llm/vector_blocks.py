"""Searches of a set of query vectors through blocks of data vectors.

Queries travel to the blocks, as they are the smaller side. Each task holds one
block at a time and streams the queries past it, so memory is bounded by the
block's size however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Answer = tuple[np.ndarray, np.ndarray, np.ndarray]  # position of the query, id, score


def usable(vectors: DataFrame, column: str, allow_zero: bool) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Null vectors and ids, vectors with null or non-finite components and vectors
    of another length than most take no part, nor do zero vectors unless allowed.
    """
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    if not allow_zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.filter(F.size("vector") == F.lit(size or 0))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The ``vector`` column as a matrix."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` smallest scores in each row, ties to smaller ids; infinite ones never."""
    if scores.shape[1] > k:
        rows, columns = np.nonzero(scores <= np.partition(scores, k - 1, axis=1)[:, k - 1:k])
    else:
        rows, columns = np.nonzero(np.ones(scores.shape, bool))
    order = np.lexsort((ids[columns], scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = (rank < k) & np.isfinite(scores[rows, columns])
    return rows[kept], columns[kept]


def search_blocks(data: DataFrame, queries: DataFrame, k: int, score_type: str, order: Callable[[str], Column],
                  build: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray, np.ndarray], Answer]]) -> DataFrame:
    """The best ``k`` of all blocks: ``query_id, rank, vec_id, score``.

    ``data`` and ``queries`` have ``block, vec_id, vector``; a query stands once
    for each block that it visits. ``build`` gets a block's ids and vectors and
    returns what answers query ids and vectors with its best ``k``.
    """
    rows = data.select("block", F.lit(False).alias("asks"), "vec_id", "vector").union(
        queries.select("block", F.lit(True), "vec_id", "vector"))
    tasks = data.sparkSession.sparkContext.defaultParallelism
    tasks = max(tasks, data.agg(F.count_distinct("block")).first()[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, answer = None, [], [], None
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if blocks[start] != block:
                    block, ids, vectors, answer = blocks[start], [], [], None
                own = part.column("vec_id").to_numpy()
                if not asks[start]:
                    ids.append(own)
                    vectors.append(matrix(part))
                    continue
                if not ids:
                    continue
                answer = answer or build(np.concatenate(ids), np.concatenate(vectors))
                for at in range(0, len(own), 512):
                    query, found, score = answer(own[at:at + 512], matrix(part.slice(at, 512)))
                    yield pa.RecordBatch.from_arrays([pa.array(own[at:at + 512][query]), pa.array(found), pa.array(score)],
                                                     names=["query_id", "vec_id", "score"])

    dealt = rows.repartition(int(tasks), "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
