"""Removal of passages that already occurred earlier in the corpus, by suffix arrays.

A byte goes if it lies in a run of ``length`` bytes that also starts earlier, in
a document with a smaller id or further up in the same one. The search is exact:

1. Every run of ``length`` bytes has a *mark*, the smallest hash of the 48-byte
   strings inside. Equal runs have equal marks, wherever they are. Neighbouring
   runs mostly share theirs and together form one *stretch* of text.
2. Stretches whose mark occurs once in the corpus can't hold repeats. A bitmap of
   the repeated marks, of a fixed size, filters them out where the text is read.
   A full bitmap would let more through, but lose nothing.
3. Stretches are first compared by hashes alone. At all occurrences but the
   first, a whole stretch repeats. Only marks that several different stretches
   share, or that one holds twice, need more; a second bitmap picks their text.
4. The different stretches of a mark meet in one shard. Its suffix array, refined
   by doubling (Larsson and Sadakane), and the common prefixes of neighbours
   (Kasai and others) show which runs occur in several stretches, and where first.
5. Each document's repeated ranges are joined to its text and cut out.

A mark with more than ``most_stretches`` different stretches, such as the edge of
a passage that very many documents quote, would not fit a shard. Its runs are
merged across shards instead, by one hash for each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table_file
from .common import extended, map_texts, text_slices

GRAM = 48
LENGTH = 100
MOST_RUNS = 256  # only stretches of periodic texts are longer; they are cut
BITMAP_BITS = 1 << 27
_BUCKET_BITS = 1 << 15  # bits in each bitmap row that Spark builds
RANGES = "array<struct<begin:bigint,end:bigint>>"


def stretches(texts: list[bytes], length: int = LENGTH, together: int = 1 << 17) -> list[np.ndarray]:
    """Text number, begin, number of runs and mark of every stretch, and whether its mark occurs in it twice.

    Works on about ``together`` bytes at a time, which stay in the processor's cache.
    """
    group = np.cumsum([0, *map(len, texts)])[:-1] // together
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    parts = [_stretches(texts[a:b], length) for a, b in zip(cuts, cuts[1:])]
    return [np.concatenate([part[0] + a for part, a in zip(parts, cuts)]),
            *(np.concatenate([part[k] for part in parts]) for k in (1, 2, 3, 4))]


def _stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(text) for text in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(bool)
    size, hashes, factor = 1, data + np.uint64(1), 0x9E3779B97F4A7C15
    while size < GRAM:  # strings of 2, 4, ... 32 and then 48 bytes
        step = min(size, GRAM - size)
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        size, factor = size + step, (3 * factor + 2) % (1 << 64)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    grams, width, size = hashes, length - GRAM + 1, 1
    while size * 2 <= width:
        hashes, size = np.minimum(hashes[:-size], hashes[size:]), size * 2
    if width > size:
        hashes = np.minimum(hashes[:size - width], hashes[width - size:])
    ends = np.cumsum(sizes)
    whole = np.zeros(len(data) + 1, np.int64)  # runs that stay inside one text
    inside = sizes >= length
    np.add.at(whole, (ends - sizes)[inside], 1)
    np.add.at(whole, (ends - length + 1)[inside], -1)
    valid = np.cumsum(whole)[:len(hashes)] > 0
    new = valid.copy()
    new[1:] &= (hashes[1:] != hashes[:-1]) | ~valid[:-1]
    new[(ends - sizes)[inside]] = True
    begin = np.flatnonzero(new)
    stop = np.append(begin[1:], len(hashes))
    text = np.searchsorted(ends, begin, "right")
    count = np.minimum(stop, ends[text] - length + 1) - begin
    # A run can only repeat within its stretch if the stretch holds its smallest hash twice.
    near = np.arange(2 * width - 1)
    same = grams[np.minimum(begin[:, None] + near, len(grams) - 1)] == hashes[begin][:, None]
    loops = (count > width) | ((same & (near < (count + width - 1)[:, None])).sum(1) > 1)
    mark = hashes[begin] * np.uint64(0x94D049BB133111EB)
    mark = (mark ^ mark >> np.uint64(31)).view(np.int64)
    parts = -(-count // MOST_RUNS)
    whole = np.repeat(np.arange(len(begin)), parts)
    skipped = (np.arange(len(whole)) - (np.cumsum(parts) - parts)[whole]) * MOST_RUNS
    return (text[whole], (begin - (ends - sizes)[text])[whole] + skipped, np.minimum(count[whole] - skipped, MOST_RUNS),
            mark[whole], loops[whole])


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of every suffix.

    Larsson-Sadakane refinement: ranks by 8 bytes first; ranks by twice as many
    follow from pairs of ranks, and only suffixes that still tie are sorted again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for k in range(8):
        first = first << np.uint64(8) | padded[k:n + k]
    order = np.argsort(first, kind="stable")
    sorted_ = first[order]
    new = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = 8
    while True:
        ties = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(ties[rank] > 1)
        if not len(open_):
            break
        next_ = np.where(open_ + known < n, rank[np.minimum(open_ + known, n - 1)] + 1, 0)
        order = np.lexsort((next_, rank[open_]))
        group, after = rank[open_][order], next_[order]
        fresh = np.concatenate([[True], group[1:] != group[:-1]])
        new = fresh | np.concatenate([[True], after[1:] != after[:-1]])
        place = np.arange(len(order))
        begins = np.maximum.accumulate(np.where(fresh, place, 0))
        rank[open_[order]] = group + np.maximum.accumulate(np.where(new, place, 0)) - begins
        known *= 2
    return rank


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, begins: np.ndarray, most: int) -> np.ndarray:
    """Common prefix, up to ``most`` bytes, of each suffix in the array with the one before it.

    Kasai's rule, applied to all strings side by side: one byte further on in a
    string, the common prefix is at most one byte shorter. Suffixes in ``begins``
    start a string.
    """
    n = len(data)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    padded = np.concatenate([data, np.zeros(most + 8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(n + most + 1, np.uint64)  # the next eight bytes, the nearest one lowest
    for k in range(8):
        eight |= padded[k:n + most + 1 + k] << np.uint64(8 * k)
    shared = np.zeros(n, np.int64)
    at, ends = begins.copy(), np.append(begins[1:], n)
    known = np.zeros(len(begins), np.int64)
    while len(at):
        other = before[at]
        known = np.where(other < 0, 0, np.maximum(known - 1, 0))
        growing = np.flatnonzero((other >= 0) & (known < most))
        while len(growing):
            differ = eight[at[growing] + known[growing]] ^ eight[other[growing] + known[growing]]
            lowest = np.frexp((differ & (~differ + np.uint64(1))).astype(float))[1] - 1  # the first bit that differs
            known[growing] += np.where(differ == 0, 8, lowest // 8)
            growing = growing[(differ == 0) & (known[growing] < most)]
        known = np.where(other < 0, 0, np.minimum(known, np.minimum(most, n - np.maximum(at, other))))
        shared[at] = known
        at = at + 1
        going = at < ends
        at, ends, known = at[going], ends[going], known[going]
    return shared[suffixes]


def repeated_runs(strings: list[bytes], places: np.ndarray, length: int) -> list[np.ndarray]:
    """Per string, the begins of its runs of ``length`` bytes that another string or run has at an earlier place.

    ``places`` orders the strings' occurrences; within a string, earlier begins come first.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(strings), np.uint8)
    owner = np.repeat(np.arange(len(strings)), sizes)
    offset = np.arange(len(data)) - begins[owner]
    suffixes = np.empty(len(data), np.int64)
    suffixes[suffix_ranks(data)] = np.arange(len(data))
    shared = common_prefixes(data, suffixes, begins, length)
    full = offset + length <= sizes[owner]  # runs that end inside their string
    suffixes_full = full[suffixes]
    group = np.cumsum(shared < length)[suffixes_full]
    runs = suffixes[suffixes_full]
    order = np.lexsort((offset[runs], places[owner[runs]], group))
    later = np.concatenate([[False], group[order][1:] == group[order][:-1]]) if len(order) else np.zeros(0, bool)
    again = np.sort(runs[order][later])
    return np.split(offset[again], np.searchsorted(owner[again], np.arange(1, len(strings))))


def _ranges(begins: np.ndarray, length: int) -> list[dict]:
    """Maximal byte ranges covered by runs with the given ascending begins."""
    if not len(begins):
        return []
    cut = np.flatnonzero(np.diff(begins) > length)
    first, last = begins[np.append(0, cut + 1)], begins[np.append(cut, len(begins) - 1)]
    return [{"begin": int(a), "end": int(b) + length} for a, b in zip(first, last)]


def mark_bitmap(marks: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """One byte per eight buckets of ``mark``; the bits of all given marks are set."""
    bucket = F.pmod(F.col("mark"), F.lit(bits))
    rows = marks.groupBy(F.floor(bucket / _BUCKET_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.pmod(bucket, F.lit(_BUCKET_BITS))).alias("bits"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for part, data in stored(rows, "mark-bitmap").toLocalIterator():  # ``bits`` in all, however many marks
        bitmap[part * _BUCKET_BITS // 8:(part + 1) * _BUCKET_BITS // 8] = np.frombuffer(data, np.uint8)
    return bitmap


def repeated_marks(documents: DataFrame, length: int) -> DataFrame:
    """Every ``mark`` that occurs twice, be it in one stretch."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            *_, own, loops = stretches([(t or "").encode() for t in batch.column("text").to_pylist()], length)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(own, own[loops]))], names=["mark"])

    return map_texts(documents.select("text"), marks, "mark bigint").groupBy("mark").count().filter("count > 1")


def repeated_ranges(documents: DataFrame, length: int = LENGTH, shard_bytes: int = 2 << 20,
                    most_stretches: int = 2_000, array_bytes: int = 1 << 18) -> DataFrame:
    """``doc_id, tag, ranges``: byte ranges of each document that occurred earlier.

    ``documents`` has ``doc_id, tag, text``; ``tag`` tells texts with one id apart.
    """
    spark = documents.sparkSession

    def candidates(marks: DataFrame, with_bytes: bool) -> DataFrame:
        """Stretches with one of the given marks: their hash and place, and their bytes or size."""
        bitmap = spark.sparkContext.broadcast(mark_bitmap(marks))
        rest = "string binary" if with_bytes else "size bigint"

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, limit=2 << 20):
                texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
                text, begin, count, mark, loops = stretches(texts, length)
                bucket = mark % (len(bitmap.value) * 8)
                often = (bitmap.value[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)
                text, begin, count, mark, loops = (x[often] for x in (text, begin, count, mark, loops))
                strings = [texts[t][a:b] for t, a, b in zip(text.tolist(), begin.tolist(), (begin + count + length - 1).tolist())]
                columns = {"key": pa.array([xxhash.xxh3_128_digest(s) for s in strings], pa.binary()), "mark": pa.array(mark),
                           "loops": pa.array(loops), "doc_id": batch.column("doc_id").take(pa.array(text)),
                           "tag": batch.column("tag").take(pa.array(text)), "begin": pa.array(begin),
                           rest.split()[0]: pa.array(strings, pa.binary()) if with_bytes else pa.array(count + length - 1)}
                yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

        return map_texts(documents, run, f"key binary, mark bigint, loops boolean, doc_id bigint, tag bigint, begin bigint, {rest}")

    # Null ids come last in the order of documents.
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "tag", "begin")
    seen = stored(candidates(repeated_marks(documents, length), False), "stretches")
    known = stored(seen.groupBy("key", "mark", "loops").agg(F.min(place).alias("first")), "different-stretches")
    often = known.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.max("loops").alias("loops"))
    often = stored(often.filter("n > 1 OR loops").drop("loops"), "shared-marks")
    firsts = candidates(often, True).groupBy("key", "mark", "string").agg(F.min(place).alias("first"))
    firsts = stored(firsts, "stretch-bytes")
    crowded = often.filter(F.col("n") > most_stretches).select("mark")
    several = firsts.join(often.filter(F.col("n") <= most_stretches).select("mark"), "mark")
    total = firsts.agg(F.coalesce(F.sum(F.octet_length("string")), F.lit(0))).first()[0]
    shards = max(spark.sparkContext.defaultParallelism, total // shard_bytes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([*batches]) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        rows = rows.combine_chunks().sort_by([(c, "ascending") for c in ("mark", "unknown", "doc_id", "tag", "begin")])
        strings, marks = rows.column("string").to_pylist(), rows.column("mark").to_numpy()
        # Equal runs have equal marks, so each array takes some whole marks, few enough for the processor's cache.
        new = np.flatnonzero(marks[1:] != marks[:-1]) + 1
        group = np.cumsum([0, *map(len, strings)])[new] // array_bytes
        cuts = [0, *new[np.diff(group, prepend=0) > 0].tolist(), len(strings)]
        found = [begins for a, b in zip(cuts, cuts[1:]) for begins in repeated_runs(strings[a:b], np.arange(b - a), length)]
        kept = [at for at, begins in enumerate(found) if len(begins)]
        ranges = pa.array([_ranges(found[at], length) for at in kept],
                          pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
        if kept:
            yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(kept)).combine_chunks(), ranges],
                                             names=["key", "inner"])

    flat = several.select("mark", "key", "string", "first.*")
    inner = flat.repartition(int(shards), "mark").mapInArrow(search, f"key binary, inner {RANGES}")
    inner = stored(inner.union(_merged_runs(firsts.join(crowded, "mark"), length)), "repeated-runs")
    decided = known.select("key", "first").join(inner, "key", "left")
    seen = seen.join(decided, "key")
    is_first = place.eqNullSafe(F.col("first"))
    shifted = F.transform("inner", lambda r: F.struct((r["begin"] + F.col("begin")).alias("begin"),
                                                      (r["end"] + F.col("begin")).alias("end")))
    whole = F.array(F.struct(F.col("begin"), (F.col("begin") + F.col("size")).alias("end")))
    ranges = seen.select("doc_id", "tag", F.when(is_first, shifted).otherwise(whole).alias("ranges")).filter("size(ranges) > 0")
    return ranges.groupBy("doc_id", "tag").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _merged_runs(firsts: DataFrame, length: int) -> DataFrame:
    """``key, inner`` for stretches of crowded marks: runs compared one by one through their hashes."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch.column("string").to_pylist()
            counts = [len(s) - length + 1 for s in strings]
            hashes = [xxhash.xxh3_128_digest(s[k:k + length]) for s, n in zip(strings, counts) for k in range(n)]
            row = pa.array(np.repeat(np.arange(len(strings)), counts))
            offsets = np.concatenate([np.arange(n) for n in counts]) if counts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), batch.column("key").take(row),
                                              batch.column("first").take(row), pa.array(offsets, pa.int64())],
                                             names=["run", "key", "first", "offset"])

    kind = firsts.schema["first"].dataType.simpleString()
    every = firsts.select("key", "string", "first").mapInArrow(
        runs, f"run binary, key binary, first {kind}, offset bigint")
    place = F.struct("first", "offset")
    earliest = every.groupBy("run").agg(F.min(place).alias("earliest"))
    later = every.join(earliest, "run").filter(place > F.col("earliest"))
    one = F.struct(F.col("offset").alias("begin"), (F.col("offset") + length).alias("end"))
    return later.groupBy("key").agg(F.collect_list(one).alias("inner"))  # at most a stretch's own runs


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH, most_stretches: int = 2_000) -> DataFrame:
    """Cut repeated passages out of ``text``; adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    A null text counts as empty. Rows that agree in id and text are one document
    and stay alike; different texts with one id are ordered by a hash. Removal can
    split a character, so ``kept`` is binary. Columns with the new names are
    replaced, all others are kept.
    """
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    documents = documents.drop(*new, "_tag", "_ranges")
    tag = F.xxhash64("text")
    ranges = repeated_ranges(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), tag.alias("tag"), "text"), length,
                             most_stretches=most_stretches)
    ranges = ranges.select(F.col("doc_id").alias("_id"), F.col("tag").alias("_other"), F.col("ranges").alias("_ranges"))
    marked = documents.withColumn("_tag", tag)
    joined = marked.join(ranges, F.col("doc_id").cast("bigint").eqNullSafe(F.col("_id")) & (F.col("_tag") == F.col("_other")),
                         "left").drop("_id", "_other", "_tag")
    kept_columns = [c for c in joined.columns if c != "_ranges"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("_ranges").to_pylist()):
                data, kept, end, removed, spans = (text or "").encode(), [], 0, 0, 0
                last = -1
                for begin, stop in sorted((r["begin"], r["end"]) for r in ranges or ()):
                    spans += begin > last
                    last = max(last, stop)
                    if stop > end:
                        kept.append(data[end:begin] if begin > end else b"")
                        removed += stop - max(begin, end)
                        end = stop
                kept.append(data[end:])
                rows.append((b"".join(kept), len(data), removed, spans))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept_columns),
                                              *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             names=[*kept_columns, *new])

    schema = extended(documents, kept="binary", n_bytes="bigint", n_removed="bigint", n_spans="bigint")
    return map_texts(joined, cut, schema)


def passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes and more that occurred earlier."""
    documents = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
