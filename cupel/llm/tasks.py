"""Run numpy code inside Spark tasks, on Arrow batch slices small enough to fit in executor memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cupel.errors import ConfigError
from cupel.llm.ragged import to_bytes_and_offsets, find_run_starts

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence[Any]],
    added_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by calling ``compute`` on Arrow arrays of ``input_cols``.

    The first input must be a text or list column, and its size determines how many rows ``compute`` gets per call.
    Existing columns with the same names as new columns are replaced.
    """
    added_schema = StructType.fromDDL(added_ddl)
    names = [name.lower() for name in df.columns]
    if unresolved_cols := [
        name for name in input_cols if names.count(name.lower()) != 1
    ]:
        raise ConfigError(
            f"Expected exactly one column of each of these names: {', '.join(unresolved_cols)}"
        )
    input_indices = [names.index(name.lower()) for name in input_cols]
    passthrough_indices = [
        index for index, name in enumerate(names) if name not in added_schema.names
    ]

    # Arrow cannot transfer duplicate column names, so rename all columns by position.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(names))))
    fields = [
        StructField(field.name, field.dataType) for field in positional_df.schema.fields
    ]
    schema = StructType(
        [fields[index] for index in passthrough_indices] + added_schema.fields
    )
    added_arrow_schema = to_arrow_schema(added_schema)
    output_names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_indices[0]):
            computed = to_record_batch(
                compute(*(batch.column(index) for index in input_indices)),
                added_arrow_schema,
            )
            yield pa.record_batch(
                [
                    *(batch.column(index) for index in passthrough_indices),
                    *computed.columns,
                ],
                output_names,
            )

    return positional_df.mapInArrow(append_columns, schema).toDF(
        *(df.columns[index] for index in passthrough_indices), *added_schema.names
    )


def map_slices(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Sequence[Any]], output_ddl: str
) -> DataFrame:
    """Map each batch slice, sized by its ``text`` column, to any number of rows with the schema ``output_ddl``."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield to_record_batch(compute(batch), arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], sizing_col: int | str
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``SLICE_BYTES`` bytes or list elements in ``sizing_col``, excluding their last row."""
    for batch in batches:
        column = batch.column(sizing_col)
        offsets = (
            column.offsets.to_numpy()
            if pa.types.is_list(column.type)
            else to_bytes_and_offsets(column)[1]
        )
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // SLICE_BYTES), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. Rows must be sorted by the integer ``keys``, and group sizes must be bounded.

    For many small groups this is much cheaper than ``applyInArrow``, which opens a stream per group.
    """

    def iter_key_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch.column(key).to_numpy() for key in keys]
            for start, end in pairwise([*find_run_starts(*key_columns), len(batch)]):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, end - start
                )

    for _, group_slices in groupby(iter_key_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group_slices])


def to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, numpy arrays or Arrow arrays. uint64 hashes are reinterpreted as int64."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(data_type, safe=False)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(*pair) for pair in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size along with its class definitions."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


class _CodeShippingWrapper:
    """Serializes a value with cloudpickle and unpickles directly to that value."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
