"""Secrets against plain regular expressions. All secrets are made up for the tests."""

import os
import random
import re
import time
from hashlib import sha256

import pytest

from tablewash.llm.secret_spans import ACCESS, ASSIGN, find_secrets, HEX, mask_secrets, secrets_job
from tablewash.sources.tables import read_table_file


def known_spans(text):
    """Spans of the known patterns, found with Python's own regular expressions."""
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(
        [("assign", ASSIGN), ("access", ACCESS), ("hex", HEX)]) for m in re.finditer(pattern, text) if kind != "assign" or len(m[2]) >= 8]
    return sorted(found)


def masked(text, spans):
    parts, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def test_many_matches_equal_plain_expressions_in_little_time(spark):
    pick = random.Random(4)
    hexes = lambda n: "".join(pick.choice("0123456789abcdef") for _ in range(n))
    words = lambda: pick.choice(["\U0001f600 ", "é", "\n", "a word ", f"secret={hexes(40)}.x ", f"token: {hexes(6)} ", "AKIA" + "B" * 14])
    texts = ["".join(words() + hexes(pick.randrange(30, 40)) + " " for _ in range(count)) for count in (1, 255, 256, 257, 1000)]
    texts += [" ".join(hexes(34) for _ in range(40_000)), "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(1)
    began = time.monotonic()
    rows = mask_secrets(find_secrets(table)).collect()
    assert time.monotonic() - began < 60
    for row in rows:
        text = texts[row.doc_id]
        spans = [tuple(s) for s in row.secrets]
        assert [s for s in spans if s[3] != "random"] == known_spans(text or "")
        assert row.text == (masked(text, spans) if text else text)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_gives_counts_and_digests_of_the_known_patterns(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {row.doc_id: row.text or "" for row in read_table_file(spark, data_dir, "documents").collect()}
    rows = secrets_job(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = known_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row.base_sha256 == sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == rank for s in spans) for rank in range(3)]
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
