"""Date normalisation: month/day/year text to real dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._columns import as_column, ColumnOrName

# Shape a rewritten date must have: four-digit year, then one- or two-digit
# month and day.
ISO_LIKE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def reorder_slashed_date(col: ColumnOrName) -> Column:
    """Rewrite ``M/D/Y`` text as ``Y-M-D`` by reordering its parts.

    Text with a ``/`` is split on every ``/`` and parts three, one and two are
    joined with ``-`` (later parts ignored, nothing padded).  Text with fewer
    than three parts gives NULL; text without ``/`` is returned unchanged.
    """
    c = as_column(col)
    parts = F.split(c, "/", -1)
    reordered = F.when(F.size(parts) >= 3, F.concat_ws("-", F.get(parts, 2), F.get(parts, 0), F.get(parts, 1)))
    return F.when(c.contains("/"), reordered).otherwise(c)


# A slashed spelling whose first three parts are month, day and a four-digit
# year (parts after the third are ignored).  Matching it is the same as
# reordering the parts and then requiring the ISO-like shape.
SLASHED_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?s:/.*)?\z"


def normalize_date(col: ColumnOrName, on_error: str = "null") -> Column:
    """Read a birth-date spelling as a DATE, NULL when it is not a real day.

    Text with ``/`` is read as month/day/year (``reorder_slashed_date``),
    other text as it is; the result must be a four-digit year, a one- or
    two-digit month and day, and a real calendar day.  So ``1/5/1999`` and
    ``1999-1-5`` are read, while two-digit years, partial dates and
    impossible days such as ``02/30`` give NULL -- or, with
    ``on_error="raise"``, fail the job.  Written as anchored regular
    expressions so each value is parsed once.
    """
    c = as_column(col)
    iso = (F.when(c.rlike(SLASHED_DATE), F.regexp_replace(c, SLASHED_DATE, "$3-$1-$2"))
           .when(~c.contains("/") & c.rlike(ISO_LIKE_DATE), c))
    parsed = iso.try_cast("date")
    return on_error_guard(c, parsed, on_error, "unreadable date")


def on_error_guard(raw: Column, result: Column, on_error: str, what: str) -> Column:
    """``result``; with ``on_error="raise"`` a non-NULL input giving NULL fails the job."""
    if on_error == "null":
        return result
    if on_error != "raise":
        raise ValueError("on_error must be 'null' or 'raise'")
    failure = F.raise_error(F.concat(F.lit(f"{what}: "), raw.cast("string")))
    return F.when(raw.isNotNull() & result.isNull(), failure).otherwise(result)


def date_is_readable(raw: ColumnOrName, parsed: Column) -> Column:
    """True for a readable date, False for unreadable text, NULL for NULL."""
    return F.when(as_column(raw).isNotNull(), parsed.isNotNull())
