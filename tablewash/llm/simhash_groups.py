"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints within ``max_bits`` differing bits agree in at least three of
``max_bits + 3`` blocks of bits. For every choice of three blocks the
fingerprints are dealt out by those bits, so each close pair meets somewhere and
a task only holds fingerprints that agree in about half their bits. There, the
sorted remaining bits are a binary trie. It is joined with itself: pairs of
nodes go down together, count the bits in which their paths differ, and are
dropped beyond ``max_bits``, or as soon as all fingerprints under both are known
to be connected. That last rule keeps dense groups of near copies cheap; what
leaves a task is a spanning star for each group, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table_file
from .common import extended, map_texts, text_slices
from .components import connected_components

KEY_BLOCKS = 3


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit integer; a column with this name is replaced."""
    kept = documents.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            own = np.array([fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.view(np.int64))],
                                             names=[*batch.schema.names, "fingerprint"])

    return map_texts(kept, run, extended(kept, fingerprint="bigint"))


def arrangements(max_bits: int) -> list[np.ndarray]:
    """Bit orders, highest first, that put every choice of three blocks in front."""
    blocks = np.array_split(np.arange(64), max_bits + KEY_BLOCKS)
    return [np.concatenate([blocks[b] for b in [*front, *(set(range(len(blocks))) - set(front))]])
            for front in combinations(range(len(blocks)), KEY_BLOCKS)]


def rearranged(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The values with bit ``order[0]`` as the highest, ``order[1]`` next, and so on."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    moved = np.packbits(bits[:, order[::-1]], axis=1, bitorder="little")
    return np.ascontiguousarray(moved).view(np.uint64).ravel()


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same, smallest label."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        a, b, low, high = (x[low < high] for x in (a, b, low, high))
        np.minimum.at(labels, high, low)  # a label is the position of a member, whose own label moves
        while True:
            next_ = labels[labels]
            if (next_ == labels).all():
                break
            labels[:] = next_


def trie_groups(values: np.ndarray, key_bits: int, max_bits: int, at_once: int = 1 << 20) -> np.ndarray:
    """Group labels for sorted distinct 64-bit values, among those that agree in their first ``key_bits``.

    Values are linked if at most ``max_bits`` bits differ; a label is the position
    of the group's first value. The trie is walked with a budget of one bit
    first, then of two, and so on: near copies connect in the cheap early walks,
    and later ones skip what is connected.
    """
    labels, shift = np.arange(len(values)), np.uint64(64 - key_bits)
    keys = values >> shift if key_bits else np.zeros_like(values)
    begin = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    end = np.append(begin[1:], len(values))
    some = end - begin > 1
    roots = np.stack([begin[some], end[some], begin[some], end[some], np.zeros(some.sum(), np.int64)])
    for budget in range(1, max_bits + 1):
        waiting = [(63 - key_bits, roots)]
        while waiting:
            bit, pairs = waiting.pop()
            if pairs.shape[1] > at_once:
                waiting.append((bit, pairs[:, at_once:]))
                pairs = pairs[:, :at_once]
            pairs = _descend(values, labels, pairs, bit, budget)
            if pairs.shape[1]:
                waiting.append((bit - 1, pairs))
    return labels


def _descend(values: np.ndarray, labels: np.ndarray, pairs: np.ndarray, bit: int, budget: int) -> np.ndarray:
    """Link the pairs of single values, and return the children of all other pairs of nodes.

    A node is a range of values; rows of ``pairs`` are the two ranges' begins and
    ends and the number of bits in which the paths to them differ.
    """
    changes = np.cumsum(np.diff(labels, prepend=0) != 0)
    a, a_end, b, b_end, _ = pairs
    settled = (labels[a] == labels[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
    pairs = pairs[:, ~settled]
    single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
    left, right = pairs[0, single], pairs[2, single]
    near = np.bitwise_count(values[left] ^ values[right]) <= budget
    _merge(labels, left[near], right[near])
    a, a_end, b, b_end, differing = pairs[:, ~single]

    def middle(low: np.ndarray, high: np.ndarray) -> np.ndarray:  # where the child for bit 1 begins
        target = (values[low] >> np.uint64(bit) | np.uint64(1)) << np.uint64(bit)
        return np.clip(np.searchsorted(values, target), low, high)

    if not len(a):
        return pairs[:, :0]
    a_mid, b_mid, other = middle(a, a_end), middle(b, b_end), a != b
    children = np.concatenate([
        np.stack([a, a_mid, b, b_mid, differing]), np.stack([a_mid, a_end, b_mid, b_end, differing]),
        np.stack([a, a_mid, b_mid, b_end, differing + 1]),
        np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, other]], axis=1)
    full = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget)
    return children[:, full & ((children[0] != children[2]) | (children[1] - children[0] > 1))]


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 3, rows_per_task: int = 1_000_000) -> DataFrame:
    """Links ``a, b`` that connect all ``fingerprint`` values within ``max_bits`` bits, directly or by others."""
    orders = arrangements(max_bits)
    sizes = [len(block) for block in np.array_split(np.arange(64), max_bits + KEY_BLOCKS)]
    key_bits = [sum(sizes[b] for b in front) for front in combinations(range(len(sizes)), KEY_BLOCKS)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, (order, bits) in enumerate(zip(orders, key_bits)):
                key = rearranged(values, order) >> np.uint64(64 - bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), number, np.int32)), pa.array(key.view(np.int64)), batch.column(0)],
                    names=["arrangement", "key", "fingerprint"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        number, values = (np.concatenate(c) for c in zip(*parts))
        for arrangement in np.unique(number):
            own = values[number == arrangement].view(np.uint64)
            moved = rearranged(own, orders[arrangement])
            order = np.argsort(moved)
            groups = trie_groups(moved[order], key_bits[arrangement], max_bits)
            linked = groups != np.arange(len(groups))
            own = own[order].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own[groups[linked]]), pa.array(own[linked])], names=["a", "b"])

    distinct = fingerprints.select("fingerprint").distinct()
    tasks = max(fingerprints.sparkSession.sparkContext.defaultParallelism,
                fingerprints.count() * len(orders) // rows_per_task)
    dealt = distinct.mapInArrow(deal, "arrangement int, key bigint, fingerprint bigint")
    met = dealt.repartition(tasks, "arrangement", "key").select("arrangement", "fingerprint")
    return met.mapInArrow(join, "a bigint, b bigint")


def group_fingerprints(marked: DataFrame, max_bits: int = 3) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fingerprint``; they are read several times, so store them."""
    known = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    groups = connected_components(close_fingerprints(known, max_bits))
    member = known.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root"))
    lowest = member.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = member.join(lowest, "_root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(*marked.columns, "component_id")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that near copies lead to.

    Null texts and texts without words have fingerprint 0 and are linked like all
    others. ``component_id`` is null only if no member has an id. Repeated rows
    stay. Columns with the new names are replaced.
    """
    marked = with_fingerprints(documents.drop("component_id"), shingle_words)
    return group_fingerprints(stored(marked, "fingerprints"), max_bits)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    marked = stored(with_fingerprints(documents).drop("text"), "fingerprints")
    return group_fingerprints(marked).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
