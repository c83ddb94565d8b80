"""Hard negatives for contrastive training, by vertical scans of vector columns.

An anchor's positives are its most similar rows of the same label. Its hard
negatives are the most similar rows of other labels whose score lies in a window
below a positive's score: near enough to teach something, not so near that they
may be positives with a wrong label.

Rows are dealt into blocks by a hash of their id, so a frequent label is spread
over all of them. A block holds its vectors by column. For each anchor the columns
are read in descending order of the anchor's components. After every few columns
the smallest and largest values of the unread ones bound what each candidate can
still reach, and those that can no longer be among the results are dropped from
the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table_file

ROW = "vec_id bigint, label bigint, vector array<double>"
STEP = 8  # columns read between two looks at the bounds


class ColumnBlock:
    """The vectors of one block by column, with the range of every column."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self.least, self.most = vectors.min(0), vectors.max(0)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray,
             possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of the candidates that stay ``possible``.

        ``possible`` gets the lowest and the highest score that each candidate
        can still have and says which ones to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        below, above = (np.append(np.cumsum(side[::-1])[::-1], 0.0) for side in (ends.min(0), ends.max(0)))
        score = np.zeros(len(candidates))
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            part = self.columns[read]
            score += anchor[read] @ (part if len(candidates) == part.shape[1] else part[:, candidates])
            left = at + len(read)
            kept = possible(score + below[left], score + above[left])
            if not kept.all():
                candidates, score = candidates[kept], score[kept]
        return candidates, score


def highest(scores: np.ndarray, k: int) -> float:
    """The ``k``-th highest score, or minus infinity if there are fewer."""
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf


def best(block: ColumnBlock, found: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` by falling score, ties by rising id."""
    order = np.lexsort((block.ids[found], -score))[:k]
    return found[order], score[order]


def over_blocks(blocks: DataFrame, asking: DataFrame, answer: Callable[[ColumnBlock, dict], Iterator[tuple]],
                schema: str) -> DataFrame:
    """What ``answer`` gives for each row of ``asking`` and each block.

    Both hold ``block, vec_id, label, vector``; ``asking`` has a list
    ``positives`` of ``vec_id, score`` besides. A task holds one block at a time
    and streams the asking rows past it. Of rows that share an id, a block keeps
    the smallest by label and vector.
    """
    listed = "array<struct<vec_id:bigint,score:bigint>>"
    rows = blocks.select("block", F.lit(False).alias("asks"), "vec_id", "label", "vector", F.lit(None).cast(listed).alias("positives"))
    rows = rows.union(asking.select("block", F.lit(True), "vec_id", "label", "vector", F.col("positives").cast(listed)))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            own, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            cuts = np.flatnonzero((np.diff(own) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if start == end:
                    continue
                piece = batch.slice(start, end - start)
                if own[start] != number:
                    number, parts, block = own[start], [], None
                if not asks[start]:
                    parts.append(piece)
                    continue
                if not parts:
                    continue
                if block is None:
                    whole = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                    ids, labels = (whole.column(c).to_numpy() for c in ("vec_id", "label"))
                    first = np.append(True, ids[1:] != ids[:-1])
                    vectors = whole.column("vector").flatten().to_numpy().reshape(len(ids), -1)
                    block, parts = ColumnBlock(ids[first], labels[first], vectors[first]), [piece.slice(0, 0)]
                found = [row for ask in piece.select(["vec_id", "label", "vector", "positives"]).to_pylist()
                         for row in answer(block, ask)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    tasks = max(blocks.sparkSession.sparkContext.defaultParallelism, asking.select("block").distinct().count())
    dealt = rows.repartition(tasks, "block").sortWithinPartitions("block", "asks", "vec_id", "label", "vector")
    return dealt.mapInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: float = 256.0, column: str = "embedding",
                        label: str = "label", rows_per_block: int = 16_384) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of floor(``scale`` * component), exact below 2**53.
    Anchors are the rows of ``vectors`` (``vec_id``, ``label`` and ``column``) for
    which ``is_anchor`` holds. A negative's score is at least the first and at
    most the second per cent of ``window`` of the positive's score. Higher scores
    come first, ties by smaller id; a row is never its own positive.

    Rows with a null id, label or vector, with null or non-finite components or
    with another number of components than most take no part. Of several rows
    with one id the smallest by label and vector counts. An anchor without a
    positive, and a positive without a negative, gives no row.
    """
    values = F.col(column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col(label).isNotNull() & values.isNotNull() & (F.size(values) > 0) & finite
    rows = vectors.filter(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
        F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("vector"), is_anchor.alias("anchor"))
    total, size = rows.agg(F.count(F.lit(1)), F.mode(F.size("vector"), True)).first()
    rows = rows.filter(F.size("vector") == F.lit(size or 0))
    number = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // rows_per_block))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int"))
    anchors = rows.filter("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anchors = stored(anchors, "anchors")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias("block")

    def nearest_same(block: ColumnBlock, ask: dict) -> Iterator[tuple]:
        own = np.flatnonzero((block.labels == ask["label"]) & (block.ids != ask["vec_id"]))
        found, score = block.scan(np.array(ask["vector"]), own, lambda low, high: high >= highest(low, positives))
        found, score = best(block, found, score, positives)
        for other, value in zip(block.ids[found].tolist(), score.tolist()):
            yield ask["vec_id"], other, int(value)

    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id"))
    same = over_blocks(blocks, anchors.select("*", everywhere, F.lit(None).alias("positives")), nearest_same,
                       "vec_id bigint, positive_id bigint, score bigint")
    same = same.withColumn("rank", place).filter(F.col("rank") <= positives).groupBy("vec_id")  # a few for each anchor
    pairs = same.agg(F.collect_list(F.struct(F.col("positive_id").alias("vec_id"), "score")).alias("positives"))
    asking = stored(anchors.join(pairs, "vec_id"), "anchors-with-positives")

    def nearest_other(block: ColumnBlock, ask: dict) -> Iterator[tuple]:
        windows = [(p["vec_id"], p["score"], -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100)
                   for p in ask["positives"] if p["score"] >= 0]  # below 0 the window is empty

        def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(low), bool)
            for _, _, least, most in windows:
                sure = highest(low[(low >= least) & (high <= most)], negatives)
                kept |= (high >= max(least, sure)) & (low <= most)
            return kept

        others = np.flatnonzero(block.labels != ask["label"])
        found, score = block.scan(np.array(ask["vector"]), others, possible)
        for positive, value, least, most in windows:
            inside = (score >= least) & (score <= most)
            own, own_score = best(block, found[inside], score[inside], negatives)
            for other, reached in zip(block.ids[own].tolist(), own_score.tolist()):
                yield ask["vec_id"], positive, other, value, int(reached)

    found = over_blocks(blocks, asking.select("*", everywhere), nearest_other,
                        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with one label in seven moved on by one."""
    embeddings = read_table_file(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(embeddings.withColumn("label", moved), F.col("vec_id") % 100 == 0)
