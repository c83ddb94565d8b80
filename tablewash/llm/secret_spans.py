"""Secrets in texts: known patterns, and strings that look random.

Everything is a DataFrame expression. Known patterns are assignments to
password-like names, access keys and long hexadecimal runs. Any other long token
goes through a battery of tests for the encoding that its characters suggest:

* chi-squared: do its characters use the alphabet evenly?
* serial correlation: does a character say nothing about the next?
* runs: does it change between lower case, upper case, digits and marks far more
  often than written words and names do?

The first two must not speak against randomness. The third gives the p-value
that an ordinary token would change so often. As a corpus holds many tokens,
short ones most of all, the p-values of each length band are held against the
Benjamini-Hochberg line, so that at most ``false_share`` of the strings found
are expected to be ordinary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file

# Kinds in the order in which spans that start together are listed.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# Sizes and characters of usual encodings, smallest first: hexadecimal, three kinds of base 32, base 36, letters,
# base 58 and base 62. The first that fits is right, as an even choice from many characters is also even among fewer.
ENCODINGS = (
    (16, "[0-9a-f]+|[0-9A-F]+"),
    (32, "[a-z2-7]+|[A-Z2-7]+|[0-9a-v]+|[0-9A-V]+|[0-9a-hjkmnp-tv-z]+|[0-9A-HJKMNP-TV-Z]+"),
    (36, "[a-z0-9]+|[A-Z0-9]+"),
    (52, "[A-Za-z]+"),
    (58, "[1-9A-HJ-NP-Za-km-z]+"),
    (62, "[A-Za-z0-9]+"),
)
NAME = "^.*[+/_=-](?=([a-z0-9]{20,}|[A-Z0-9]{20,})=*$)"  # name or path before a value in one letter case
PADDING = "(?<=[^=])={1,6}$"
KINDS = ("assign", "access", "hex", "random")
BANDS = (24, 32, 48, 64, 128)  # lengths at which a new band begins
BINS = 400  # p-values are compared by tenths of their negative logarithm, up to 40
WORD_CHANGES = 0.08  # changes of character class for each pair of neighbours in ordinary tokens
GROUP = 256  # spans that are gathered at a time
_SPAN = "struct<start:int,end:int,token:string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it again for every array element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def groups(array: Column) -> Column:
    """The array cut into arrays of ``GROUP`` elements, the last one shorter."""
    return bound(array, lambda own: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(own) - 1) / GROUP).cast("int")), lambda n: F.slice(own, n * GROUP + 1, F.lit(GROUP))))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``start, end, token``, in characters.

    The text between matches gives the offsets. Adding to an array copies it, so
    the spans are gathered in groups.
    """
    tokens = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(tokens))
    pairs = F.zip_with(gaps, tokens, lambda gap, token: F.struct(F.length(gap).alias("gap"), token.alias("token")))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["token"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["token"].alias("token"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_group(done: Column, group: Column) -> Column:
        return F.aggregate(group, F.struct(done["at"].alias("at"), none.alias("spans")), add, lambda own: F.struct(
            own["at"].alias("at"), F.concat(done["groups"], F.array(own["spans"])).alias("groups")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("groups"))
    found = F.aggregate(groups(pairs), start, add_group, lambda done: F.flatten(done["groups"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others; each group of spans first looks for the others near it."""
    overlap = lambda a, start, end: (a["start"] < end) & (start < a["end"])

    def keep(group: Column, known: Column) -> Column:
        first, last = F.get(group, F.lit(0))["start"], F.element_at(group, -1)["end"]
        return bound(F.filter(known, lambda k: overlap(k, first, last)), lambda near: F.filter(
            group, lambda span: ~F.exists(near, lambda k: overlap(k, span["start"], span["end"]))))

    free = bound(others, lambda known: F.flatten(F.transform(groups(spans), lambda group: keep(group, known))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), free).otherwise(spans)


def _code(character: Column) -> Column:
    return F.ascii(character).cast("double")


def random_score(token: Column) -> Column:
    """Negative log10 of the runs test's p-value; 0 if another test rejects randomness.

    A name or path before a value in one letter case is left out.
    """
    value = F.regexp_replace(token, NAME, "")
    parts = F.struct(value.alias("value"), F.regexp_replace(value, PADDING, "").alias("bare"))
    return F.get(F.transform(F.array(parts), lambda part: _value_score(part["value"], part["bare"])), F.lit(0))


def _serial_correlation(codes: Column, mean: Column) -> Column:
    """Correlation of each code with the next one."""
    spread = F.aggregate(codes, F.lit(0.0), lambda total, code: total + (code - mean) * (code - mean))
    pairs = F.size(codes) - 1
    products = F.zip_with(F.slice(codes, F.lit(1), pairs), F.slice(codes, F.lit(2), pairs), lambda a, b: (a - mean) * (b - mean))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product) / F.greatest(spread, F.lit(1e-9))


def _value_score(value: Column, bare: Column) -> Column:
    """Score of a value; ``bare`` is the value without padding, which is not drawn from the alphabet."""
    n = F.length(bare).cast("double")
    alphabet = F.coalesce(*[F.when(bare.rlike(f"^({characters})$"), float(size)) for size, characters in ENCODINGS],
                          F.lit(64.0))
    characters = F.split(bare, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, character: total + F.pow(
        n - F.length(F.replace(bare, character, F.lit(""))), F.lit(2.0)))
    uneven = (alphabet / n * squares - n - (alphabet - 1)) / F.sqrt(2 * (alphabet - 1))
    serial = bound(F.transform(characters, _code), lambda codes: bound(
        F.aggregate(codes, F.lit(0.0), lambda total, code: total + code) / n, lambda mean: _serial_correlation(codes, mean)))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    changes = F.length(classes) - 1
    expected = (F.length(value) - 1) * WORD_CHANGES
    z = F.greatest((changes - expected) / F.sqrt(expected * (1 - WORD_CHANGES)), F.lit(0.0))
    tail = (0.717 * z + 0.416 * z * z) / 2.302585 + 0.30103  # normal tail, by a known approximation
    return F.when((uneven <= 4) & (F.abs(serial) * F.sqrt(n) <= 3.5), tail).otherwise(0.0)


def band(token: Column) -> Column:
    """Number of the token's length band."""
    return sum(((F.length(token) >= bound).cast("int") for bound in BANDS), F.lit(0))


def _bin(score: Column) -> Column:
    return F.least(F.floor(score * 10), F.lit(BINS)).cast("int")


def discovery_bins(documents: DataFrame, false_share: float = 0.01) -> list[int]:
    """Per length band, the lowest bin of scores that counts as random, from all tokens of all texts."""
    tokens = documents.select(F.explode(F.regexp_extract_all(F.col("text"), F.lit(TOKEN), F.lit(0))).alias("token"))
    counts = tokens.groupBy(band(F.col("token")).alias("band"), _bin(random_score(F.col("token"))).alias("bin")).count()
    seen: dict[int, dict[int, int]] = {}
    for number, place, n in counts.collect():  # bands times bins at most
        seen.setdefault(number, {})[place] = n
    lowest = [BINS + 1] * (len(BANDS) + 1)
    for number, bins in seen.items():
        total, found = sum(bins.values()), 0
        for place in sorted(bins, reverse=True):
            found += bins[place]
            if place and 10 ** (-place / 10) <= false_share * found / total:
                lowest[number] = place
    return lowest


def find_secrets(documents: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Add ``secrets``, an array of ``start, rank, end, kind`` in order (characters, end exclusive).

    ``rank`` is the kind's place in ``KINDS``. Random strings that touch a known
    pattern are left to it. Null and empty texts have no secrets. A column named
    ``secrets`` is replaced, all others are kept.
    """
    lowest = F.array(*[F.lit(place) for place in discovery_bins(documents, false_share)])
    text = F.coalesce(F.col("text"), F.lit(""))
    value = lambda span: F.length(F.regexp_extract(span["token"], ASSIGN, 2)) >= 8
    marked = documents.drop("secrets").select(
        "*", F.filter(matches(text, ASSIGN), value).alias("_assign"), matches(text, ACCESS).alias("_access"),
        matches(text, HEX).alias("_hex"), matches(text, TOKEN).alias("_tokens"))
    known = F.concat("_assign", "_access", "_hex")
    random = F.filter(apart(F.col("_tokens"), known), lambda t: _bin(random_score(t["token"])) >= F.get(lowest, band(t["token"])))

    def labelled(rank: int, column: Column | str) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                      s["end"].alias("end"), F.lit(KINDS[rank]).alias("kind")))

    spans = [labelled(rank, column) for rank, column in enumerate(("_assign", "_access", "_hex", random))]
    return marked.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_assign", "_access", "_hex", "_tokens")


def mask_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` by ``mask``; touching spans share one."""
    text = F.col("text")

    def cut_group(done: Column, group: Column) -> Column:
        # Finding a place in a text takes time in proportion to it, so each group works on its own part.
        end = F.greatest(done["at"], F.array_max(F.transform(group, lambda span: span["end"])))

        def cut(part: Column, own: Column, span: Column) -> Column:
            gap = F.substr(part, own["at"] - done["at"] + 1, F.greatest(span["start"] - own["at"], F.lit(0)))
            new = F.when(span["start"] >= own["at"], F.concat(own["text"], gap, F.lit(mask))).otherwise(own["text"])
            return F.struct(F.greatest(own["at"], span["end"]).alias("at"), new.alias("text"))

        return bound(F.substr(text, done["at"] + 1, end - done["at"]), lambda part: F.aggregate(
            group, F.struct(done["at"].alias("at"), F.lit("").alias("text")), lambda own, span: cut(part, own, span),
            lambda own: F.struct(own["at"].alias("at"), F.concat(done["parts"], F.array(own["text"])).alias("parts"))))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(groups(F.col("secrets")), start, cut_group, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(text))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known patterns and all spans."""
    found = find_secrets(read_table_file(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
