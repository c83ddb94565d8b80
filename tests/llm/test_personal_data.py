"""Personal data against plain regular expressions. All addresses, numbers and accounts are made up for the test."""

import hashlib
import random
import re
import time

from tablewash.llm.personal_data import find_personal_data, luhn, mod_97, personal_data_job, personal_spans

ODD = [None, "", " ", "a@b", "a@b.c@d.e", "@b.c@d.e a%+b@c-d.e.f.", "x.@y.z..w@v.u", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.4",
       "+1 (017) 555-7713 and +12345", "+((((1", "4111 1111 1111 1111, 4111-1111-1111-1112", "4111111111111111 4111 1111 1111 1111",
       "é 00000000000000 \U0001f600 a@é.com b@c.com", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1"]


def plain_spans(text):
    """The strict kinds by the expressions as a reader would write them."""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, rule, valid) in enumerate(rules)
             for m in re.finditer(rule, text) if valid(m)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_strict_kinds_equal_plain_expressions():
    pick = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(pick.choices("0123456789.+- @ab(", k=pick.randrange(60))) for _ in range(20_000)]
    for text in texts:
        own = [span[:3] for span in personal_spans(text) if span[2] in ("email", "ip", "card", "phone")]
        assert own == plain_spans(text), text


def test_checksums():
    assert luhn("79927398713") and not luhn("79927398710")
    assert mod_97("GB82 WEST 1234 5698 7654 32") and not mod_97("GB82 WEST 1234 5698 7654 33")


def test_words_before_a_number_decide():
    kinds = lambda text: [span[2] for span in personal_spans(text)]
    assert kinds("my SSN is 123-45-6789") == ["ssn"]
    assert kinds("part 123-45-6789") == []
    assert kinds("call me: 555-123-4567") == ["local_phone"]
    assert kinds("order 555-123-4567, call us") == []
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("invoice 4111111111111111") == ["card"]
    scores = [personal_spans(text)[0][3] for text in ("visa 4111111111111111", "4111111111111111", "invoice 4111111111111111")]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == 3


def test_long_texts_take_linear_time():
    started = time.monotonic()
    for part in ("a", "1", "1.", "1 ", " @b.c", "a@b", "+1", "+1(", "AB12 "):
        personal_spans(part * (2_000_000 // len(part)))
    assert time.monotonic() - started < 60


def test_rows_and_columns_are_kept(spark):
    rows = [(n, text, "x") for n, text in enumerate(ODD)] * 2
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, personal string")).collect()
    assert len(found) == len(rows)
    assert all([tuple(s)[:3] for s in row.personal if s.kind != "iban"] == plain_spans(row.text or "") for row in found)
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_counts_and_digest_of_a_table(spark, tmp_path):
    rows = list(enumerate(ODD))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in personal_data_job(spark, str(tmp_path)).collect():
        spans = plain_spans(ODD[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(span[2] == kind for span in spans) for kind in ("email", "ip", "card", "phone")]
        written = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert row.spans == written
