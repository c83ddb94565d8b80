"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Regular expressions propose e-mail and network addresses, card numbers, phone
numbers, bank accounts and American social security numbers. Card numbers must
pass the Luhn check, bank accounts the mod-97 check. Each span then gets a score:
its kind's own weight, more if a word before it names the kind ("call", "IBAN"),
less if one speaks against it ("invoice", "version").

The first four kinds are strict enough to count at any score. The others count
from ``LEAST_SCORE`` on, and only where they touch no span of the first four.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file
from .common import extended, map_texts, text_slices

Span = tuple[int, int]

# Kinds in the order in which spans that start together are listed, each with its weight, the words that speak for it
# and whether it counts at any score.
KINDS = {
    "email": (0.9, r"e-?mail|contact|write", True),
    "ip": (0.6, r"ip|address|host|server|login", True),
    "card": (0.7, r"card|visa|mastercard|credit|debit|payment", True),
    "phone": (0.8, r"phone|telephone|tel|call|mobile|cell|fax|whatsapp", True),
    "iban": (0.8, r"iban|account|bank|transfer", False),
    "ssn": (0.3, r"ssn|social security|taxpayer", False),
    "local_phone": (0.3, r"phone|telephone|tel|call|mobile|cell|fax|whatsapp", False),
}
AGAINST = re.compile(r"\b(?:invoice|order|version|release|isbn|issn|part|serial|ticket|tracking)\b", re.I)
FOR = {kind: re.compile(rf"\b(?:{words})\b", re.I) for kind, (_, words, _) in KINDS.items()}
CONTEXT = 40  # characters before a span in which words count
LEAST_SCORE = 0.5

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z][A-Z][0-9][0-9](?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
# The other numbers are only looked for where digits and their separators make up a stretch of some length.
NUMBERS = re.compile(r"[0-9][0-9 .()-]{6,}+")
# A match that could begin inside a run of digits also begins at its start, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
SSN = re.compile(r"(?<!\w)(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!\w)")
LOCAL_PHONE = re.compile(r"(?<![\w+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?!\w)")


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the digits' check sum, every second one from the right doubled, ends in 0."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def low_parts(address: str) -> bool:
    """Whether all parts of a network address are at most 255."""
    parts = [part.lstrip("0") or "0" for part in address.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def emails(text: str) -> Iterator[Span]:
    """Addresses, found by their domain: a long text without ``@`` is only searched for that."""
    free = 0  # no address begins before here
    for domain in DOMAIN.finditer(text):
        at = domain.start()
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        free = at + 1
        if start < at:
            free = domain.end()
            yield start, free


def accounts(text: str) -> Iterator[Span]:
    for match in IBAN.finditer(text):
        start = match.start()
        if not (start and (text[start - 1].isalnum() or text[start - 1] == "_")) and mod_97(match[0]):
            yield match.span()


def in_numbers(text: str) -> dict[str, list[Span]]:
    """Spans of the kinds that consist of digits and their separators."""
    found: dict[str, list[Span]] = {"ip": [], "card": [], "ssn": [], "local_phone": []}
    for stretch in NUMBERS.finditer(text):
        start, end = stretch.start(), stretch.end() + 1  # the next character tells whether a number is over
        found["ip"] += [m.span() for m in IP.finditer(text, start, end) if low_parts(m[0])]
        found["card"] += [m.span() for m in CARD.finditer(text, start, end)
                          if len(m[0]) > 11 and 12 <= len(number := digits(m[0])) <= 19 and luhn(number)]
        found["ssn"] += [m.span() for m in SSN.finditer(text, start, end)]
        start -= text[start - 1:start] == "("
        found["local_phone"] += [m.span() for m in LOCAL_PHONE.finditer(text, start, end)]
    return found


def context_score(text: str, kind: str, start: int) -> float:
    """The kind's weight, moved by the words before ``start``."""
    before = text[max(0, start - CONTEXT):start]
    score = KINDS[kind][0] + 0.3 * bool(FOR[kind].search(before)) - 0.3 * bool(AGAINST.search(before))
    return min(max(score, 0.0), 1.0)


def personal_spans(text: str) -> list[tuple[int, int, str, float]]:
    """``start, end, kind, score`` of all personal data in one text, by start and then kind."""
    spans = in_numbers(text)
    spans["email"], spans["iban"] = list(emails(text)), list(accounts(text))
    spans["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    sure = sorted(span for kind, (_, _, always) in KINDS.items() if always for span in spans[kind])
    found = []
    for rank, (kind, (_, _, always)) in enumerate(KINDS.items()):
        for span in spans[kind]:
            if always or not touches(sure, span):
                score = context_score(text, kind, span[0])
                if always or score >= LEAST_SCORE:
                    found.append((span[0], rank, span[1], kind, score))
    return [(start, end, kind, score) for start, _, end, kind, score in sorted(found)]


def touches(taken: list[Span], span: Span) -> bool:
    """Whether a span shares a character with one of the sorted ``taken``.

    Spans of one kind are disjoint, so at most one of each of the four kinds
    reaches past the start of a span that begins after it.
    """
    at = bisect_left(taken, (span[1], 0))
    return any(end > span[0] for _, end in taken[max(0, at - 8):at])


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal``, an array of ``start, end, kind, score`` in order (characters, end exclusive).

    Null and empty texts give an empty array. A column named ``personal`` is
    replaced, all others are kept; repeated rows are searched each on its own.
    """
    kept = documents.drop("personal")
    schema = extended(kept, personal="array<struct<start:int,end:int,kind:string,score:double>>")
    position = kept.columns.index(text)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            spans = [[dict(zip(("start", "end", "kind", "score"), span)) for span in personal_spans(t or "")]
                     for t in batch.column(position).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], names=[*batch.schema.names, "personal"])

    return map_texts(kept, run, schema)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the strict kinds and all spans."""
    found = find_personal_data(read_table_file(spark, data_dir, "documents").select("doc_id", "text"))
    strict = [kind for kind, (_, _, always) in KINDS.items() if always]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, strict),
        F.sha2(listed(F.filter("personal", lambda s: s["kind"].isin(strict))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"))
