"""Running user-written Python functions over DataFrames.

These wrappers are the extension points for logic that built-in expressions
cannot state.  All of them move rows to Python in Arrow batches; none pulls
data to the driver.  Integers stay exact, also in columns with NULLs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .integrity import flag_exists

# Rows that a user aggregate groups at once, in bytes.
CHUNK_BYTES = 32 << 20

RowFunction = Callable[[Mapping[str, Any]], Iterable[Mapping[str, Any]]]


def _as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        return T._parse_datatype_string(schema)
    return schema


def _to_batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    kinds = to_arrow_schema(schema)
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)


def _to_frame(batches: Iterable[pa.RecordBatch]) -> pd.DataFrame | None:
    """The batches as one frame whose integers stay integers beside NULLs; None if there are none."""
    parts = list(batches)
    return pa.Table.from_batches(parts).to_pandas(integer_object_nulls=True) if parts else None


def flat_map(df: DataFrame, fn: RowFunction, schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every row; it returns zero, one or many output rows.

    ``fn`` receives a mapping of column name to value and returns an
    iterable of mappings keyed by the output schema's names.  Returning
    nothing drops the row.
    """
    out_schema = _as_schema(schema)
    names = out_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row for record in batch.to_pylist() for row in fn(record) or ()]
            yield _to_batch([tuple(row.get(name) for name in names) for row in out], out_schema)

    return df.mapInArrow(run, out_schema)


def multi_output(df: DataFrame, fn: Callable[[Mapping[str, Any]], Iterable[tuple[str, Mapping[str, Any]]]],
                 outputs: Sequence[str], schema: T.StructType | str, tag_col: str = "output",
                 checkpoint: bool = True) -> dict[str, DataFrame]:
    """Run a row function that emits ``(output_name, row)`` pairs.

    The function runs once over the input; its tagged result is checkpointed
    to the session's checkpoint folder (when ``checkpoint``), and each named
    output is then a filter over that result, so the Python function is not
    re-run per output.  Unknown output names raise.
    """
    out_schema = _as_schema(schema)
    tagged_schema = T.StructType([T.StructField(tag_col, T.StringType(), False), *out_schema.fields])
    allowed = set(outputs)

    def emit(record):
        for tag, row in fn(record) or ():
            if tag not in allowed:
                raise ValueError(f"row function emitted to unknown output {tag!r}")
            yield {tag_col: tag, **row}

    tagged = flat_map(df, emit, tagged_schema)
    if checkpoint:
        tagged = tagged.checkpoint(eager=True)
    return {name: tagged.filter(F.col(tag_col) == name).drop(tag_col) for name in outputs}


def _key_converter(field: T.StructField):
    integral = isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))

    def convert(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        return int(v) if integral else v
    return convert


def _joined(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pd.DataFrame]:
    """Frames of several batches each, up to about ``limit`` bytes: grouping a few large ones is much
    faster than many small ones."""
    parts, size = [], 0
    for batch in batches:
        parts.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield _to_frame(parts)
            parts, size = [], 0
    if parts:
        yield _to_frame(parts)


def _groups(frame: pd.DataFrame, keys: Sequence[str], value: str, converters: Sequence[Callable]) -> Iterator[tuple[tuple, pd.Series]]:
    """Each distinct key (NULL keys form one group) with its values, found by one
    stable sort on combined key codes."""
    codes = np.zeros(len(frame), dtype=np.int64)
    for k in keys:
        c, uniques = pd.factorize(frame[k], use_na_sentinel=False)
        codes = codes * (len(uniques) + 1) + c
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    values = frame[value].iloc[order]
    found = zip(*[map(convert, frame[k].iloc[order[starts]]) for k, convert in zip(keys, converters)])
    for key, start, end in zip(found, starts, [*starts[1:], len(order)]):
        yield key, values.iloc[start:end]


def combine_per_key(df: DataFrame, keys: Sequence[str], value: str,
                    partial: Callable[[pd.Series], Any], merge: Callable[[list[Any]], Any],
                    finish: Callable[[Any], Any], schema: T.StructType | str) -> DataFrame:
    """Run a user aggregate over all values of each key, in two stages.

    ``partial`` receives a chunk of one key's values and returns a small
    picklable state; ``merge`` combines states of one key; ``finish`` turns
    the merged state into the output value.  Stage one runs on every input
    partition and emits one state per key present there -- the map-side
    combine, so a key holding a third of all rows is spread over all
    partitions.  The states are then hash-partitioned by key and stage two
    merges and finishes them.  Every value reaches ``partial`` exactly once;
    NULL keys form one group.  Each task holds some megabytes of rows and one
    state per key, never a whole group.
    """
    import pickle

    keys = list(keys)
    out_schema = _as_schema(schema)
    key_fields = [df.schema[k] for k in keys]
    converters = [_key_converter(f) for f in key_fields]
    state_schema = T.StructType([*key_fields, T.StructField("_state", T.BinaryType())])

    def first_stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        for frame in _joined(batches):
            for key, values in _groups(frame, keys, value, converters):
                state = partial(values)
                states[key] = merge([states[key], state]) if key in states else state
        yield _to_batch([(*key, pickle.dumps(state)) for key, state in states.items()], state_schema)

    def second_stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = _to_frame(batches)
        if frame is not None:
            yield _to_batch([(*key, finish(merge([pickle.loads(state) for state in states])))
                             for key, states in _groups(frame, keys, "_state", converters)], out_schema)

    partial_states = df.select(*keys, value).mapInArrow(first_stage, state_schema)
    return partial_states.repartition(*keys).mapInArrow(second_stage, out_schema)


def map_with_side_input(df: DataFrame, side: DataFrame, on: str, side_col: str,
                        fn: Callable[[pd.DataFrame, frozenset], pd.DataFrame],
                        schema: T.StructType | str) -> DataFrame:
    """Apply ``fn(batch, listed)``, where ``listed`` holds the side table's values that occur in the batch.

    The batch can only match these values of ``side[side_col]`` by its column
    ``on``, so ``fn`` sees what it would find in the whole list.  They are
    marked by a join; the list itself never travels, whatever its size.
    """
    columns = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch[columns], frozenset(batch.loc[batch["_listed"], on]))

    return flag_exists(df, side, on, "_listed", side_col).mapInPandas(run, _as_schema(schema))
