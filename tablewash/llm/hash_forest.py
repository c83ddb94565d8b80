"""Approximate nearest neighbours with a forest of long hash strings.

A vector's string in a tree has one symbol for each of several random rotations:
the axis, with its sign, to which the rotated vector is closest. Near vectors share
long prefixes. Every block of data keeps one sorted array of strings per tree. A
query looks for its longest prefix matches in all trees by binary search, then
gives up one symbol at a time in all trees together until it has enough
candidates, and compares these exactly. What is enough is a share of the block, so
small and large blocks are searched alike.

On isotropic data (random directions, 64 dimensions) the defaults compare under half
of a block and find over nine tenths of the true neighbours, also among only 500
rows; clustered data needs fewer trees.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file
from .vector_blocks import Answer, best, search_blocks, usable


class HashForest:
    """Sorted hash strings of a block of vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = 48, symbols: int = 3, axes: int = 32, seed: int = 7):
        self.vectors, self.symbols = vectors, symbols
        size, generator = vectors.shape[1], np.random.default_rng(seed)
        axes = min(axes, size)
        self.bits = (2 * axes - 1).bit_length()
        self.rotations = [[np.linalg.qr(generator.normal(size=(size, size)))[0][:, :axes] for _ in range(symbols)]
                          for _ in range(trees)]
        strings = self.strings(vectors)
        self.order = [np.argsort(own, kind="stable") for own in strings]
        self.sorted = [own[order] for own, order in zip(strings, self.order)]

    def strings(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per tree, the vectors' strings packed into integers, first symbol highest."""
        found = []
        for tree in self.rotations:
            packed = np.zeros(len(vectors), np.int64)
            for rotation in tree:
                turned = vectors @ rotation
                axis = np.abs(turned).argmax(1)
                packed = packed << self.bits | axis * 2 + (turned[np.arange(len(turned)), axis] > 0)
            found.append(packed)
        return found

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """Per query, positions of vectors that share the longest prefix that gives ``enough`` matches over all trees."""
        strings = self.strings(queries)
        result: list[np.ndarray | None] = [None] * len(queries)
        for dropped in range(self.symbols):
            shift = dropped * self.bits
            low = [np.searchsorted(own, asked >> shift << shift) for own, asked in zip(self.sorted, strings)]
            high = [np.searchsorted(own, (asked >> shift) + 1 << shift) for own, asked in zip(self.sorted, strings)]
            total = np.sum(high, axis=0) - np.sum(low, axis=0)
            for at in np.flatnonzero(total >= enough):
                if result[at] is None:
                    result[at] = np.unique(np.concatenate([o[a[at]:b[at]] for o, a, b in zip(self.order, low, high)]))
        everything = np.arange(len(self.vectors))
        return [everything if own is None else own for own in result]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, share: float = 0.25,
                       rows_per_block: int = 32_768, column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest rows found, by Euclidean distance.

    Queries are the rows of ``vectors`` (``vec_id`` and ``column``) for which
    ``is_query`` holds; a row is no neighbour of its own id. Ties go to smaller
    ids. Fewer than ``k`` rows come back only if there are no more. ``share`` is the
    number of prefix matches to look for, all trees together, over the rows of a block.
    """
    rows = usable(vectors, column, allow_zero=False)
    blocks = max(1, -(-rows.count() // rows_per_block))
    data = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))
    queries = rows.filter(is_query).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(int(blocks) - 1))))

    def build(ids: np.ndarray, block: np.ndarray):
        forest = HashForest(block)

        def answer(asking: np.ndarray, queries: np.ndarray) -> Answer:
            found = []
            for at, own in enumerate(forest.candidates(queries, int(np.ceil(share * len(ids))))):
                if np.count_nonzero(ids[own] != asking[at]) < k:  # the same few rows in every tree
                    own = np.arange(len(ids))
                distance = np.sqrt(((block[own] - queries[at]) ** 2).sum(1))
                distance[ids[own] == asking[at]] = np.inf
                _, columns = best(distance[None], ids[own], k)
                found.append((np.full(len(columns), at), ids[own][columns], distance[columns]))
            return tuple(np.concatenate(part) for part in zip(*found))

        return answer

    return search_blocks(data, queries, k, "double", F.asc, build)


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding."""
    return nearest_neighbours(read_table_file(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
