"""Packing tokenised documents into training sequences of one fixed length.

Only the histogram of piece lengths decides how pieces combine, so the plan is
made from at most ``capacity`` counts however large the corpus is:

1. patterns of two to four lengths that fill a sequence exactly, or nearly, are
   enumerated from the lengths that occur;
2. non-negative least squares fits how often each pattern repeats so that the
   patterns together use up the histogram, and the counts are rounded down;
3. what is left is packed best-fit, again many equal sequences at a time.

A plan row says: pieces of this length with ranks from ``first`` on go, one each,
to sequences ``sequence``, ``sequence + 1``, ... at ``offset``. Pieces find their
place by a join on their length and a rank within it. Ranks are counted in
blocks, so a very common length does not meet in one task.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table_file
from .common import EncodedWords, byte_symbols, map_texts, text_slices, tokenizer_file

CAPACITY = 4096
END_OF_TEXT = 1
PLAN_SCHEMA = "length bigint, first bigint, last bigint, sequence bigint, offset bigint"


def uncached_tokenizer(definition: str):
    """The tokenizer of a JSON file without its own word cache, which words that come once only slow down."""
    from tokenizers import Tokenizer, models

    tokenizer, model = Tokenizer.from_str(definition), json.loads(definition)["model"]
    if model["type"] == "BPE":
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        options = {k: v for k, v in model.items() if k not in ("type", "vocab", "merges") and v is not None}
        tokenizer.model = models.BPE(model["vocab"], merges, cache_capacity=0, **options)
    return tokenizer


def encode_words(tokenizer, words: list[str], mark: str = "|", together: int = 500) -> dict[str, bytes]:
    """Ids of many words at once, told apart by a mark that none of them holds.

    One call for a few hundred words takes a third of the time of one call each.
    """
    words = [word for word in words if mark not in word]
    groups = [words[at:at + together] for at in range(0, len(words), together)]
    lines = tokenizer.encode_batch_fast([f" {mark} ".join(group) for group in groups], add_special_tokens=False)
    mark_id = tokenizer.encode(mark, add_special_tokens=False).ids[0]
    found = {}
    for group, line in zip(groups, lines):
        ids = np.array(line.ids, "<u4")
        cuts = (np.flatnonzero(ids == mark_id) * 4).tolist()
        data = ids.tobytes()
        found.update(zip(group, map(data.__getitem__, map(slice, [0, *(c + 4 for c in cuts)], [*cuts, len(data)]))))
    return found


class PlainWords:
    """Encodes lower-case words of letters alone, which are single units to the tokenizer, many times faster.

    Such a word only goes through the merges, which a second library does for all
    words at once. A zero byte stands for the end of a word. Vocabularies that mark
    no word ends or are not numbered in the order of their merges have no plain words.
    """

    def __init__(self, definition: str):
        import tiktoken

        model, symbols = json.loads(definition)["model"], byte_symbols()
        mark, vocabulary = model.get("end_of_word_suffix"), model["vocab"]
        made = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        self.usable = bool(mark) and made == sorted(made)
        if self.usable:
            ranks = {bytes(map(symbols.__getitem__, token.removesuffix(mark))) + b"\0" * token.endswith(mark): n
                     for token, n in vocabulary.items()}
            self.library = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
            self.last = np.zeros(max(ranks.values()) + 1, bool)
            self.last[[n for token, n in ranks.items() if token.endswith(b"\0")]] = True

    def holds(self, word: str) -> bool:
        return self.usable and word.isalpha() and word.islower() and is_normalized("NFC", word)

    def encode(self, words: list[str]) -> dict[str, bytes]:
        if not words:
            return {}
        ids = np.array(self.library.encode_ordinary("\0".join(words) + "\0"), "<u4")
        ends = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
        data = ids.tobytes()
        return dict(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))


def lower_parts(text: str) -> list[str]:
    """The text's parts between blanks and line feeds, with A to Z in lower case.

    The tokenizer drops white space and lower-cases too, so fewer different parts
    have the same ids. It first joins letters with the accents that follow them,
    and there are joined forms of small letters alone, so texts with such accents
    keep their capitals.
    """
    data = text.encode().replace(b"\n", b" ")
    accents = b"\xcc" in data or b"\xcd" in data  # first bytes of U+0300 to U+036F
    return (data if accents else data.lower()).decode().split(" ")


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_TEXT, remembered: int = 1_000_000) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids``: every document's ids, cut at ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids and ends with ``end_id``
    after a document's last token. A null text counts as empty and gives the end
    id alone. Words between blanks or line feeds are encoded on their own, as
    the tokenizer drops white space, and reused by the worker.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end_id], "<u4").tobytes()
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = None
        for batch in text_slices(batches):
            if words is None:
                tokenizer, plain = uncached_tokenizer(vocabulary.value), PlainWords(vocabulary.value)
                words = EncodedWords(
                    lambda word: array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes(), remembered)
            split = [lower_parts(text or "") for text in batch.column("text").to_pylist()]
            if len(words) > remembered:
                words.clear()
            new = set().union(*split).difference(words)
            # Punctuation is always split from letters, so a last full stop or comma can be encoded apart.
            ended = {word for word in new if word.endswith((".", ",")) and word[-2:-1].isalpha()}
            bases = (new - ended).union([word[:-1] for word in ended], ".,").difference(words)
            fast = [word for word in bases if plain.holds(word)]
            words.update(plain.encode(fast))
            words.update(encode_words(tokenizer, list(bases.difference(fast))))
            words.update({word: words[word[:-1]] + words[word[-1]] for word in ended})
            rows = []
            for doc_id, parts in zip(batch.column("doc_id").to_pylist(), split):
                ids = b"".join(map(words.__getitem__, parts)) + last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return map_texts(documents.select(F.col("doc_id").cast("bigint"), "text"), run, schema)


def full_patterns(counts: np.ndarray, most_slots: int = 4, partners: int = 12) -> np.ndarray:
    """Patterns of a few occurring lengths that fill a sequence, one per row, padded with 0.

    For each largest length, the second is drawn from ``partners`` lengths spread
    over those that fit, and likewise the third; the last slot takes the longest
    length that still fits.
    """
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[present > 0]
    if not len(present):
        return np.zeros((0, most_slots), np.int64)
    longest = np.zeros(capacity + 1, np.int64)  # the longest occurring length up to each size
    longest[present] = present
    longest = np.maximum.accumulate(longest)
    found, open_ = [], np.zeros((len(present), most_slots), np.int64)
    open_[:, 0] = present
    for slot in range(1, most_slots):
        room = capacity - open_.sum(1)
        closed = open_.copy()
        closed[:, slot] = np.minimum(longest[room], closed[:, slot - 1])
        found.append(closed)
        share = np.linspace(0.1, 0.9, partners if slot == 1 else 3)
        wide = np.repeat(open_, len(share), axis=0)
        wide[:, slot] = np.minimum(longest[(np.repeat(room, len(share)) * np.tile(share, len(open_))).astype(int)],
                                   wide[:, slot - 1])
        open_ = np.unique(wide[wide[:, slot] > 0], axis=0)
        if not len(open_):
            break
    patterns = np.unique(np.concatenate(found), axis=0)
    return patterns[patterns.sum(1) >= capacity - capacity // 64]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats whose lengths sum to ``counts``."""
    used = patterns > 0
    size = len(counts)
    back = lambda per_length: (per_length[patterns] * used).sum(1)
    repeats = np.ones(len(patterns))
    target = back(counts.astype(float))
    for _ in range(steps):
        made = np.bincount(patterns[used], np.repeat(repeats, used.sum(1)), size)
        repeats *= target / np.maximum(back(made), 1e-12)
    return repeats


def plan_sequences(counts: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place all pieces counted per length; returns plan rows and the number of sequences."""
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    taken, rows, sequences = np.zeros_like(left), [], 0

    def place(pattern: list[int], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for length in pattern:
            rows.append((length, int(taken[length]), int(taken[length]) + repeats, sequences, offset))
            taken[length] += repeats
            left[length] -= repeats
            offset += length
        sequences += repeats

    def fits(pattern: list[int]) -> int:
        return min(left[length] // pattern.count(length) for length in set(pattern))

    if left[capacity]:
        place([capacity], int(left[capacity]))
    patterns = full_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            pattern = [int(length) for length in patterns[at] if length]
            if repeats[at] and (n := min(int(repeats[at]), int(fits(pattern)))):
                place(pattern, n)
    present = np.flatnonzero(left)
    while len(present):
        pattern, room = [int(present[-1])], capacity - int(present[-1])
        free = left.copy()
        free[pattern[0]] -= 1
        while room:
            fit = present[:np.searchsorted(present, room, "right")]
            fit = fit[free[fit] > 0]
            if not len(fit):
                break
            # Best fit: an exact pair if there is one, else the longest piece.
            rest = room - fit
            pair = fit[(free[rest] > 0) & ((rest != fit) | (free[fit] > 1))]
            length = int(fit[-1] if fit[-1] == room or not len(pair) else pair[-1])
            pattern.append(length)
            free[length] -= 1
            room -= length
        place(pattern, int(fits(pattern)))
        present = present[left[present] > 0]
    return rows, sequences


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, block_rows: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length`` (1 to ``capacity``).

    Sequences are gapless from offset 0. Repeated rows are packed separately;
    an empty table stays empty. ``pieces`` is read several times, so pass a
    stored table. ``block_rows`` is about how many pieces one task ranks.
    """
    spark = pieces.sparkSession
    added = ("sequence_id", "offset", "_block", "_rank", "_base")
    pieces = pieces.drop(*added)
    total = pieces.count()
    # Rows that agree in all that is hashed and sorted are interchangeable.
    block = F.pmod(F.xxhash64(*pieces.columns), F.lit(64 + total // block_rows))
    pieces = pieces.withColumn("_block", block)
    per_block = pieces.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_block.groupBy("length").agg(F.sum("_n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    plan = spark.createDataFrame(plan_sequences(counts)[0], PLAN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_block.select("length", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    own = Window.partitionBy("length", "_block").orderBy(*[c for c in pieces.columns if c not in ("length", "_block")])
    ranked = pieces.withColumn("_rank", F.row_number().over(own) - 1).join(bases, ["length", "_block"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_base"))
    place = plan.select(F.col("length").alias("_length"), "first", "last", "sequence", F.col("offset").alias("_offset"))
    found = ranked.join(F.broadcast(place), (F.col("length") == F.col("_length"))
                        & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("last")))
    return found.select(*[c for c in pieces.columns if c != "_block"],
                        (F.col("sequence") + F.col("_rank") - F.col("first")).alias("sequence_id"),
                        F.col("_offset").alias("offset"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes among sequences of at most 4096 tokens."""
    documents = read_table_file(spark, data_dir, "documents")
    pieces = token_pieces(documents, tokenizer_file("word_bpe_49k.json")).drop("ids")
    return pack_pieces(stored(pieces, "token-pieces"))
