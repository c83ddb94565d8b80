"""Text column expressions: trimming, field splitting, substring tests, title case."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._columns import as_column, ColumnOrName

# Unicode White_Space code points (the characters str.strip() and the Unicode
# standard treat as white space), as one regular-expression class that Java
# and RE2 both read: tab to carriage return, space, next line, no-break
# space, ogham space mark, the en quad to hair space block, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same code points as a plain string, for trimming by character set.
WHITESPACE_CHARS = "".join(
    map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Runs of letters, or runs of anything else: the pieces title case works on.
LETTER_RUNS = r"\p{L}+|\P{L}+"

_REGEX_SPECIAL = set(r"\^$.|?*+()[]{}")


def regex_literal(text: str) -> str:
    """Escape ``text`` so a Java regular expression matches it literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def strip(col: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space (tabs and CR included).

    Plain ``trim`` only removes spaces; ``btrim`` with the full White_Space
    set removes them all, without the cost of a regular expression.
    """
    return F.btrim(as_column(col), F.lit(WHITESPACE_CHARS))


def split_fields(col: ColumnOrName, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty parts."""
    return F.split(as_column(col), regex_literal(sep), -1)


def field(parts: Column, position: int) -> Column:
    """The 1-based ``position``-th part of a split, NULL past the end."""
    return F.get(parts, position - 1)


def contains_any(col: ColumnOrName, needles: Iterable[str]) -> Column:
    """True when the text contains any needle (case-sensitive).

    A NULL input gives NULL, which a filter drops; the plain OR of
    ``contains`` terms is pushed down to Parquet scans as ``StringContains``
    filters.  Wrap it in ``coalesce(..., False)`` where a strict flag is needed.
    """
    c = as_column(col)
    terms = [c.contains(n) for n in needles]
    if not terms:
        raise ValueError("contains_any needs at least one substring")
    cond = terms[0]
    for term in terms[1:]:
        cond = cond | term
    return cond


def title_case(col: ColumnOrName) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Matches Python's ``str.title``: anything that is not a letter (digits,
    spaces, apostrophes, hyphens, combining marks) is kept and ends a run, so
    ``o'neil,mary-jane`` becomes ``O'Neil,Mary-Jane``.  ``initcap`` only
    starts a word after a space and would give ``O'neil``.  A letter without a
    single upper-case letter (``ß``) stays as it is, and ``İ`` becomes a plain
    ``i`` inside a word, so applying it twice changes nothing more.
    """
    runs = F.regexp_extract_all(as_column(col), F.lit(LETTER_RUNS), 0)

    def cased_run(run: Column) -> Column:
        first, rest = F.substring(run, 1, 1), F.substring(run, 2, 2 ** 31 - 1)
        upper = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
        return F.concat(upper, F.lower(F.translate(rest, "İ", "i")))

    cased = F.transform(runs, cased_run)
    return F.when(as_column(col).isNotNull(), F.array_join(cased, ""))


def prefix_before(col: ColumnOrName, delimiter: str) -> Column:
    """The text before the first ``delimiter``, or all of it if there is none."""
    return F.substring_index(as_column(col), delimiter, 1)


def map_values(col: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by their mapped value; other values pass through."""
    c = as_column(col)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    return c if out is None else out.otherwise(c)


def to_bigint_or_null(col: ColumnOrName) -> Column:
    """Integer text (outer white space allowed, optional sign) as BIGINT.

    Anything else -- a decimal point, blank text, overflow -- gives NULL
    instead of failing the job.
    """
    stripped = strip(col)
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("bigint"))
