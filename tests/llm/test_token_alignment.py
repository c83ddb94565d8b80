"""Token alignment against the tokenizers' own libraries and a merge written as one loop."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablewash.llm.common import byte_symbols, tokenizer_file
from tablewash.llm.token_alignment import ByteEncoder, align_tokens, alignment_job, count_links, cut_merge, merge_ends

BYTES, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ODD = [None, "", " ", "a", "two  blanks ", " 　x", "a ▁ mark", "line\n\nend.\n", "é é Å İ", "\U0001f600 <|endoftext|> <s>",
       "tab\tand   blank", "x" * 3000, "Don't STOP, don't stop.", "\x1c\x00 control", "unbelievable misalignments 12345678"]


def overlaps(a, b):
    """Links and groups of two lists of token sizes, by one loop over both."""
    links, groups, i, j, start = [], [], 0, 0, (0, 0)
    end_a, end_b = np.cumsum(a).tolist(), np.cumsum(b).tolist()
    while i < len(a):
        links.append((i, j))
        x, y = end_a[i], end_b[j]
        i, j = i + (x <= y), j + (y <= x)
        if x == y:
            groups.append((range(start[0], i), range(start[1], j)))
            start = i, j
    return links, groups


def expected(texts):
    """Result columns for each text."""
    import sentencepiece

    one = Tokenizer.from_file(BYTES)
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    symbols = byte_symbols()
    rows, holders = [], Counter()
    for text in texts:
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, two.encode(text or "")
        bytes_a = [bytes(symbols[c] for c in one.id_to_token(n)) for n in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if two.is_byte(n) else p.replace("▁", " ").encode()
                   for n, p in zip(b, map(two.id_to_piece, b))]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        links, groups = overlaps([len(t) for t in bytes_a], [len(t) for t in bytes_b])
        links = [(a[i], b[j]) for i, j in links]
        holders.update(set(links))
        rows.append((len(a), len(b), [([a[i] for i in x], [b[j] for j in y]) for x, y in groups], links))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    for n_a, n_b, groups, links in rows:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (n_a, n_b, len(groups), len(links), sum(holders[link] == most[link[0]] for link in links),
               sum(holders[link] for link in links), written)


def test_pieces_of_a_merge_give_the_whole():
    pick = np.random.default_rng(0)
    for _ in range(300):
        total = int(pick.integers(1, 80))
        ends = [np.append(np.flatnonzero(pick.random(total - 1) < pick.random()) + 1, total) for _ in range(2)]
        links, groups = overlaps(*(np.diff(e, prepend=0) for e in ends))
        size = int(pick.integers(1, 12))
        own_a, own_b, common_a, common_b = merge_ends(*ends, size)
        assert sorted(zip(own_a.tolist(), own_b.tolist())) == links
        assert np.flatnonzero(common_a).tolist() == [x[-1] for x, _ in groups]
        assert np.flatnonzero(common_b).tolist() == [y[-1] for _, y in groups]
        assert set(np.diff(cut_merge(*ends, size).sum(1))[:-1]) <= {size}


def test_alignment_equals_one_loop_and_a_corpus_count(spark):
    pick = random.Random(0)
    texts = ODD + [" ".join(pick.choices("the unalignable Wörter of token izers, 2024 misalign".split(), k=40)) for _ in range(60)]
    texts += texts[-5:]
    rows = [(n, text, "g", "c") for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, groups string, count string").repartition(5)
    found = count_links(align_tokens(table, BYTES, PIECES, chunk_bytes=2000).cache()).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found] == list(expected(texts))
    assert [(r.doc_id, r.text) for r in found] == [row[:2] for row in rows]


def test_digests_of_a_table(spark, tmp_path):
    schema = "doc_id bigint, text string"
    spark.createDataFrame(list(enumerate(ODD)), schema).write.parquet(str(tmp_path / "some/documents.parquet"))
    found = alignment_job(spark, str(tmp_path / "some")).orderBy("doc_id").collect()
    digest = lambda text: text and hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r)[1:] for r in found] == [(*row[:-1], digest(row[-1])) for row in expected(ODD)]
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert alignment_job(spark, str(tmp_path / "none")).count() == 0


def test_long_white_space_is_encoded():
    with open(BYTES, encoding="utf-8") as file:
        encoder = ByteEncoder(file.read())
    text = "a" + " " * 200_000 + "b\n"
    tokens = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert b"".join(map(encoder.tokens.__getitem__, tokens)).decode() == " " + text
