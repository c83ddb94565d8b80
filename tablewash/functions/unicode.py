"""Unicode normalisation, which Spark SQL has no built-in function for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .._columns import as_column, ColumnOrName
from .text import WHITESPACE_CHARS


def _nfc_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


_nfc_udf = F.pandas_udf(_nfc_series, T.StringType())


def nfc(col: ColumnOrName) -> Column:
    """Unicode NFC composition of the text (NULL stays NULL).

    Runs as an Arrow-batched Python function; apply it to distinct values
    rather than to every row where the data allows.
    """
    return _nfc_udf(as_column(col))


def _canonical_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v).strip(WHITESPACE_CHARS).lower()
                      if isinstance(v, str) else None)


_canonical_udf = F.pandas_udf(_canonical_series, T.StringType())


def canonical_text(col: ColumnOrName) -> Column:
    """NFC composition, outer white space removed, then the Unicode default
    lower-case mapping -- the same on every machine, whatever the JVM locale
    (Spark's ``lower`` follows the JVM's default locale for non-ASCII text).

    Runs as an Arrow-batched Python function; apply it to distinct values.
    """
    return _canonical_udf(as_column(col))
