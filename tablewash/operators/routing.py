"""Routing rows to named outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, tags: Mapping[str, Column], tag_col: str = "tag") -> DataFrame:
    """One output row per tag whose condition the row meets.

    Conditions are tested independently (not as a ``when`` chain), so a row
    can carry several tags; a row meeting none disappears.  It is a single
    pass: the tags become an array that is exploded in place.
    """
    if not tags:
        raise ValueError("tag_rows needs at least one tag")
    candidates = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in tags.items()])
    return df.withColumn(tag_col, F.explode(F.array_compact(candidates)))


def route(df: DataFrame, tags: Mapping[str, Column]) -> dict[str, DataFrame]:
    """Separate frames, one per tag, each holding the rows that meet its condition."""
    return {name: df.filter(F.coalesce(cond, F.lit(False))) for name, cond in tags.items()}


def split_tagged(tagged: DataFrame, names, tag_col: str = "tag") -> dict[str, DataFrame]:
    """Split an already tagged frame into one frame per tag name."""
    return {name: tagged.filter(F.col(tag_col) == F.lit(name)).drop(tag_col) for name in names}
