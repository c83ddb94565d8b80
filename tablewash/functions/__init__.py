"""Column expressions: each takes and returns a ``Column``; all but ``nfc`` and ``canonical_text`` are built-in Spark expressions."""

from .dates import date_is_readable, normalize_date, reorder_slashed_date
from .unicode import canonical_text, nfc
from .names import name_is_splittable, split_person_name
from .text import (
    contains_any,
    field,
    map_values,
    prefix_before,
    regex_literal,
    split_fields,
    strip,
    title_case,
    to_bigint_or_null,
    WHITESPACE_CLASS,
)

__all__ = [
    "canonical_text", "contains_any", "date_is_readable", "nfc", "field", "map_values", "name_is_splittable",
    "normalize_date", "prefix_before", "regex_literal", "reorder_slashed_date",
    "split_fields", "split_person_name", "strip", "title_case", "to_bigint_or_null",
    "WHITESPACE_CLASS",
]
