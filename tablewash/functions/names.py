"""Person-name splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._columns import as_column, ColumnOrName
from .dates import on_error_guard
from .text import title_case


def _name_parts(col: ColumnOrName) -> Column:
    c = as_column(col)
    return F.when(c.contains(","), F.split(c, ",", -1)).otherwise(F.split(c, " ", -1))


def name_is_splittable(col: ColumnOrName) -> Column:
    """True when the name gives at least two parts; NULL for a NULL name."""
    return F.size(_name_parts(col)) >= 2


def split_person_name(col: ColumnOrName, on_error: str = "null") -> Column:
    """Split a person's name into ``struct<fname, lname>``, both title-cased.

    ``last,first`` is read when the text has a comma, ``first last``
    otherwise; parts are split on every single comma or space, not trimmed,
    and parts after the second are dropped (a middle name becomes the
    surname; two spaces give an empty surname).  A name that gives fewer
    than two parts -- one word, or blank -- gives NULL (or fails the job
    with ``on_error="raise"``); a NULL name gives NULL.
    """
    c = as_column(col)
    parts = _name_parts(c)
    has_comma = c.contains(",")
    first = F.when(has_comma, F.get(parts, 1)).otherwise(F.get(parts, 0))
    last = F.when(has_comma, F.get(parts, 0)).otherwise(F.get(parts, 1))
    split = F.when(F.size(parts) >= 2, F.struct(title_case(first).alias("fname"), title_case(last).alias("lname")))
    return on_error_guard(c, split, on_error, "name cannot be split")
