"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text's bytes into tokens, so their token ends are two rising
sequences that meet wherever both cut. Merging them gives the links (a token of one
and a token of the other that share bytes) and the groups between common ends.

The ends of many documents are merged as one long sequence. Binary searches along
the diagonals of the merge grid cut it into pieces with the same number of ends,
however long the documents are; each piece is merged on its own, and groups that
reach over a cut are put together afterwards.

A link's count is the number of documents that hold it. Workers name the links of a
few megabytes of text by their place in a dictionary. Only the dictionaries are
counted over the corpus, and each gets the counts of its own links back.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table_file
from .common import byte_symbols, extended, map_texts, text_slices, tokenizer_file
from .piece_offsets import BYTE_PIECE, SPACE, OffsetEncoder

# How the byte-level tokenizer cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{50000}")
PIECE_ENDS = 1 << 16
CHUNK_BYTES = 8 << 20
DICTIONARY = "array<struct<a:int,b:int,documents:int>>"


class ByteEncoder:
    """Ids and token bytes of a byte-level BPE tokenizer given as JSON; special tokens are plain text.

    The vocabulary is loaded into the fastest library. That one fails on very
    long white space, which texts with such runs leave to the JSON's own library.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.careful = Tokenizer.from_str(definition)
        self.careful.encode_special_tokens = True
        parsed = json.loads(definition)
        special = {token["content"] for token in parsed["added_tokens"]}
        symbols = byte_symbols()
        vocabulary = {token: n for token, n in parsed["model"]["vocab"].items() if token not in special}
        ranks = {bytes(map(symbols.__getitem__, token)): n for token, n in vocabulary.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        made = [vocabulary["".join(pair)] for pair in merges]
        if made != sorted(made):
            raise ValueError("only vocabularies numbered in the order of their merges are supported")
        self.library = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            self.tokens[n] = token

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", self._ids(" " + text)).tobytes() for text in texts]

    def _ids(self, text: str) -> list[int]:
        if len(text) > 50_000 and LONG_BLANK.search(text):
            return self.careful.encode(text, add_special_tokens=False).ids
        return self.library.encode_ordinary(text)


class PieceEncoder:
    """Ids and token bytes of a SentencePiece model that adds a leading space."""

    def __init__(self, model: bytes):
        self.encoder = OffsetEncoder(model)
        library = self.encoder.library
        self.tokens = [bytes([int(piece[3:5], 16)]) if library.is_byte(n) else piece.replace(SPACE, " ").encode()
                       for n, piece in enumerate(map(library.id_to_piece, range(library.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[bytes]:
        return [ids for ids, _ in self.encoder.encode(texts)]


def cut_merge(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Where to cut two sorted sequences so that each piece merges ``size`` elements of both.

    One row ``(i, j)`` for each cut, the first and the last included: of equal
    elements, those of ``a`` come first. All diagonals are searched at once.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, size), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        other = diagonal - middle - 1
        open_ = low < high
        take = np.zeros(len(low), bool)
        take[open_] = a[middle[open_]] <= b[other[open_]]
        low, high = np.where(open_ & take, middle + 1, low), np.where(open_ & ~take, middle, high)
    return np.stack([low, diagonal - low], axis=1)


def merge_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens given by their rising ends, and which ends are common.

    Returns the token of ``a`` and of ``b`` for each link, and for every token of
    ``a`` and of ``b`` whether the other side also ends there. Both sequences end
    at the same place.
    """
    links_a, links_b = [], []
    common_a, common_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    cuts = cut_merge(a, b, size)
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        own_a, own_b = a[i:i_end], b[j:j_end]
        over_a = j + np.searchsorted(own_b, own_a)  # the token of b that holds the last byte of each of a
        common_a[i:i_end] = b[over_a] == own_a
        under_b = i + np.searchsorted(own_a, own_b)
        same = np.zeros(len(own_b), bool)
        inside = under_b < i_end
        same[inside] = a[under_b[inside]] == own_b[inside]
        if i and len(own_b) and own_b[0] == a[i - 1]:  # its partner closed the piece before
            same[0] = True
        common_b[j:j_end] = same
        links_a += [np.arange(i, i_end), under_b[~same]]
        links_b += [over_a, np.arange(j, j_end)[~same]]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *links_a]), np.concatenate([none, *links_b]), common_a, common_b


def token_writer(size: int, marks: str) -> np.ndarray:
    """The bytes of each id below ``size`` followed by each of two ``marks``, padded with zeros."""
    return np.array([[f"{n}{mark}" for n in range(size)] for mark in marks], "S")


def written_groups(a: np.ndarray, b: np.ndarray, common_a: np.ndarray, common_b: np.ndarray,
                   names_a: np.ndarray, names_b: np.ndarray) -> np.ndarray:
    """All tokens in the order of the groups, first ``a`` and then ``b``, each with the mark that follows it."""
    last_a, last_b = np.flatnonzero(common_a), np.flatnonzero(common_b)
    group_a, group_b = np.cumsum(common_a) - common_a, np.cumsum(common_b) - common_b
    text = np.empty(len(a) + len(b), max(names_a.dtype, names_b.dtype))
    text[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = names_a[common_a.astype(int), a]
    text[np.arange(len(b)) + last_a[group_b] + 1] = names_b[common_b.astype(int), b]
    return text


class Aligner:
    """Aligns lists of texts; holds both tokenizers."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a, self.b = ByteEncoder(byte_tokenizer), PieceEncoder(piece_model)
        self.size_a, self.size_b = (np.array([len(t) for t in side.tokens]) for side in (self.a, self.b))
        self.names_a, self.names_b = token_writer(len(self.size_a), ",|"), token_writer(len(self.size_b), ",;")

    def _same(self, text: str, ids_a: bytes, ids_b: bytes) -> bool:
        """Whether both sides' tokens spell a space and the text."""
        data = (" " + text).encode()
        return all(b"".join(map(side.tokens.__getitem__, memoryview(ids).cast("I"))) == data
                   for side, ids in ((self.a, ids_a), (self.b, ids_b)))

    def align(self, texts: list[str]) -> tuple[list[tuple[int, int, int, int, str]], np.ndarray, np.ndarray]:
        """Per text its numbers of tokens, groups and links and the written groups; then the links of all texts.

        Links come as keys that hold both ids, with the text of each.
        """
        pairs = [(ids_a, ids_b) if text and self._same(text, ids_a, ids_b) else (b"", b"")
                 for text, ids_a, ids_b in zip(texts, self.a.encode(texts), self.b.encode(texts))]
        a, b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*pairs))
        n_a, n_b = (np.array([len(ids) // 4 for ids in side]) for side in zip(*pairs))
        link_a, link_b, common_a, common_b = merge_ends(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]))
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        groups = np.bincount(text_of_a[common_a], minlength=len(texts))
        written = written_groups(a, b, common_a, common_b, self.names_a, self.names_b)
        ends = np.cumsum(n_a + n_b)
        rows = []
        for na, nb, n, end in zip(n_a.tolist(), n_b.tolist(), groups.tolist(), ends.tolist()):
            text = written[end - na - nb:end].tobytes().translate(None, b"\0")[:-1].decode()
            rows.append((na, nb, n, na + nb - n, text))
        return rows, a[link_a] << 32 | b[link_b], text_of_a[link_a]


def in_planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all lowest bytes first, which compresses well when most are small."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def align_tokens(documents: DataFrame, byte_tokenizer_path: str, piece_model_path: str, text: str = "text",
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a SentencePiece model (b) on every text.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and three columns for :func:`count_links`: ``chunk``,
    ``links`` and ``dictionary``. Existing columns with these names are replaced,
    all others are kept. Null and empty texts, and texts that a tokenizer does
    not give back byte for byte, have no tokens. Repeated rows stay and count
    as documents of their own.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_tokenizer_path, encoding="utf-8") as definition, open(piece_model_path, "rb") as model:
        files = context.broadcast((definition.read(), model.read()))
    new = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string",
           "chunk": "bigint", "links": "binary", "dictionary": DICTIONARY}
    kept = documents.drop(*new)
    position = kept.columns.index(text)
    entry = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int32())]))

    def finished(parts: list[tuple], chunk: int) -> Iterator[pa.RecordBatch]:
        """The rows of a chunk, each link named by its place in the chunk's dictionary; the first row holds that."""
        keys, own = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
        once = np.concatenate([p[4] for p in parts])  # marks the first of a document's equal links
        count = np.bincount(own[once], minlength=len(keys))
        order = np.argsort(-count, kind="stable")  # frequent links get small numbers
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        own, at = place[own], 0
        fields = [pa.array(values.astype(np.int32)) for values in (keys[order] >> 32, keys[order] & 0xFFFFFFFF, count[order])]
        whole = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "documents"]))
        for number, (batch, rows, keys, lengths, _) in enumerate(parts):
            cuts = [at, *(at + np.cumsum(lengths)).tolist()]
            links = [in_planes(own[start:end]) for start, end in zip(cuts, cuts[1:])]
            at = cuts[-1]
            empty = pa.nulls(batch.num_rows - (number == 0), entry)
            columns = [*(pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]), pa.array([r[4] for r in rows], pa.string()),
                       pa.array([chunk] * batch.num_rows, pa.int64()), pa.array(links, pa.binary()),
                       pa.concat_arrays([whole.cast(entry), empty]) if number == 0 else empty]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, parts, size = None, [], 0
        chunk = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, text):
            aligner = aligner or Aligner(*files.value)
            texts = [t or "" for t in batch.column(position).to_pylist()]
            rows, keys, text_of = aligner.align(texts)
            order = np.lexsort((keys, text_of))
            keys, text_of = keys[order], text_of[order]
            once = np.append(True, (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1]))[:len(keys)]
            parts.append((batch, rows, keys, np.bincount(text_of, minlength=len(texts)), once))
            size += sum(map(len, texts))
            if size >= chunk_bytes:
                yield from finished(parts, chunk)
                chunk, parts, size = chunk + 1, [], 0
        if parts:
            yield from finished(parts, chunk)

    return map_texts(kept, run, extended(kept, **new))


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the result of :func:`align_tokens`, whose three helper columns go.

    A link's count is the number of rows of the whole table that hold it.
    ``n_best`` says how many of a row's links have the highest count of all links
    of their first id, ``count_sum`` adds up the counts. ``aligned`` is read
    twice, so pass a stored table.
    """
    aligned = aligned.drop("n_best", "count_sum")
    entries = aligned.filter("dictionary is not null").select("chunk", F.posexplode("dictionary").alias("place", "link"))
    entries = entries.select("chunk", "place", "link.*")
    total = entries.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    most = F.max("count").over(Window.partitionBy("a"))  # one row for each id of the other vocabulary at most
    total = total.withColumn("best", F.col("count") == most)
    known = entries.select("chunk", "place", "a", "b").join(total, ["a", "b"]).select("chunk", "place", "count", "best")
    kept = aligned.drop("chunk", "links", "dictionary")
    documents = aligned.select("chunk", F.lit(-1).alias("place"), "links", F.struct(*kept.columns).alias("row"))
    rows = known.unionByName(documents, allowMissingColumns=True)
    names = [*kept.columns, "n_best", "count_sum"]
    # A chunk's counts come first, then its documents.
    dealt = rows.repartition("chunk").sortWithinPartitions("chunk", F.col("place") < 0, "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, counts, bests, table = None, [], [], None
        for batch in batches:
            own, places = (batch.column(c).to_numpy() for c in ("chunk", "place"))
            cuts = np.flatnonzero((np.diff(own) != 0) | (np.diff((places < 0).astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if own[start] != chunk:
                    chunk, counts, bests, table = own[start], [np.zeros(0, np.int64)], [np.zeros(0, bool)], None
                if places[start] >= 0:
                    counts.append(part.column("count").to_numpy())
                    bests.append(part.column("best").to_numpy(zero_copy_only=False))
                    continue
                table = table or (np.concatenate(counts), np.concatenate(bests))
                links = [from_planes(data) for data in part.column("links").to_pylist()]
                sums = [[int(side[place].sum()) for place in links] for side in (table[1], table[0])]
                yield pa.RecordBatch.from_arrays([*part.column("row").flatten(), *(pa.array(s, pa.int64()) for s in sums)], names=names)

    return map_texts(dealt, run, extended(kept, n_best="bigint", count_sum="bigint"))


def alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both tokenizers line up in every document, with a digest of the groups."""
    documents = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    digested = aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    return count_links(stored(digested, "token-links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
