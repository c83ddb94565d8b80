"""SentencePiece encoding that knows which source bytes each piece covers.

The text is first normalised by longest-prefix replacement through the model's
compiled character map, recording for every normalised byte where it came from.
Pieces are then cut from the normalised text and projected back to byte spans of
the original. Spans tile the text: piece i covers the bytes from the end of
piece i-1 to its own end.

No piece of the supported models holds a space after another character, so the
text splits before each run of spaces and every part has its own encoding. Parts
recur all the time; each worker encodes a part once and reuses the result.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file
from .common import EncodedWords, extended, map_texts, text_slices, tokenizer_file

SPACE = "▁"  # the mark that stands for a space inside pieces
BYTE_PIECE = 6  # piece type of the 256 single-byte pieces


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = varint() if key & 7 == 2 else 4 if key & 7 == 5 else 8
        yield key >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """Replacement rules compiled into a double-array trie, longest source first."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.targets = compiled[4 + size:]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest rule source at ``start``, and its replacement."""
        found, node = None, 0
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
        for at in range(start, len(data)):
            node ^= data[at]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & (1 << 31 | 255) != data[at]:
                break
            node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
            if unit >> 8 & 1:
                value = self.units[node] & (1 << 31) - 1
                found = at + 1 - start, self.targets[value:self.targets.index(b"\0", value)]
        return found

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte.

        Spaces count as the three bytes of their mark, as they do inside pieces.
        """
        data, out, source, at = text.encode(), [], [], 0
        while at < len(data):
            rule = self.longest(data, at) if self.units else None
            if rule:
                size, target = rule
            else:
                first = data[at]
                size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                target = data[at:at + size]
            out.append(target)
            source += [at] * len(target.replace(b" ", SPACE.encode()))
            at += size
        return b"".join(out).decode(), np.array([*source, len(data)], np.int64)


class OffsetEncoder:
    """Encodes texts with one model; ``encode`` gives ids and the source end of each piece."""

    def __init__(self, model: bytes, remembered: int = 700_000):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces, norm = [], {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), piece.get(3, 1)))
            elif field == 3:
                norm = dict(_fields(value))
        if not norm.get(3, 1) or norm.get(4, 1) or not norm.get(5, 1):
            raise ValueError("only models that add a leading space and keep all spaces are supported")
        if any(SPACE in text.lstrip(SPACE) for text, _ in pieces):
            raise ValueError("models with pieces across words are not supported")
        self.map = CharacterMap(norm.get(2, b""))
        size = lambda mark: np.array([1 if kind == BYTE_PIECE else len(text.replace(SPACE, mark).encode())
                                      for text, kind in pieces])
        self.plain, self.marked = size(" "), size(SPACE)
        self.space = self.library.piece_to_id(SPACE)
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.parts = EncodedWords(self._encode_part, remembered)

    def _encode_part(self, part: str) -> bytes:
        """Ids of a part given without its first space."""
        return array("I", self.library.encode(part) or [self.space]).tobytes()

    def _whole(self, text: str, source: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a normalised text in one go and project its pieces through ``source``."""
        ids = self.library.encode(text)
        ends = np.cumsum(self.marked[ids]) - len(SPACE.encode())
        return array("I", ids).tobytes(), source[np.maximum(ends, 0)].astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Per text: little-endian 32-bit ids, and likewise the byte where each piece ends."""
        result = []
        for text in texts:
            if self.map.units or SPACE in text:
                result.append(self._whole(*self.map.normalise(text)))
                continue
            parts = text.split(" ") if text else []
            if "" in parts:  # runs of spaces belong together
                parts = [run[1:] for run in re.findall(" +[^ ]*", " " + text)]
            ids = b"".join(map(self.parts.__getitem__, parts))
            ends = np.cumsum(self.plain[np.frombuffer(ids, "<u4")]) - 1  # the first space is not in the source
            result.append((ids, ends.astype("<u4").tobytes()))
        return result

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.library.decode([np.frombuffer(x, "<u4").tolist() for x in ids], num_threads=1) if ids else []


def encode_with_offsets(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Encode a text column; a null text counts as empty, all other columns are kept.

    Adds ``ids`` (little-endian unsigned 32-bit, with begin and end ids),
    ``ends`` (likewise, the source byte after each piece; 0 for the begin id and
    the text's size for the end id) and ``decoded``, the text the library gives
    back for the ids. Existing columns with these names are replaced.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    new = ("ids", "ends", "decoded")
    kept = documents.drop(*new)
    position = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_slices(batches, text):
            encoder = encoder or OffsetEncoder(model.value)
            texts = [t or "" for t in batch.column(position).to_pylist()]
            ids, ends = [], []
            first, last = (np.array([i], "<u4").tobytes() for i in (encoder.begin, encoder.end))
            for source, (own, spans) in zip(texts, encoder.encode(texts)):
                ids.append(first + own + last)
                ends.append(bytes(4) + spans + np.array([len(source.encode())], "<u4").tobytes())
            columns = [pa.array(ids, pa.binary()), pa.array(ends, pa.binary()), pa.array(encoder.decode(ids), pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *new])

    return map_texts(kept, run, extended(kept, ids="binary", ends="binary", decoded="string"))


def piece_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    documents = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_with_offsets(documents, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
