"""Handle schema drift by merging schemas and widening column types."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cupel.functions import column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def is_read_compatible(file_schema: StructType, read_schema: StructType) -> bool:
    """Return whether Parquet files can be read with ``read_schema``, which holds if it only adds columns."""
    return (
        _get_column_types(file_schema).items() <= _get_column_types(read_schema).items()
    )


def widest_schema(first: StructType, second: StructType) -> StructType:
    """Merge the columns of two schemas, widening types losslessly and falling back to string.

    Nested fields are merged recursively. Names are matched case-insensitively, as in Spark.
    """
    fields = {}
    for field in (*first, *second):
        existing = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing.name, _widen_type(existing.dataType, field.dataType)
        )
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a wider schema, filling missing columns with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(_cast_struct_fields(column, df.schema, schema))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _widen_type(first: DataType, second: DataType) -> DataType:
    if first.simpleString() == second.simpleString():
        return first
    match first, second:
        case StructType(), StructType():
            return widest_schema(first, second)
        case ArrayType(), ArrayType():
            return ArrayType(_widen_type(first.elementType, second.elementType))
        case IntegralType(), IntegralType():
            return LongType()
        case (IntegerType(), DoubleType()) | (DoubleType(), IntegerType()):
            return DoubleType()
        case (DateType(), TimestampType()) | (TimestampType(), DateType()):
            return TimestampType()
    return StringType()


def _cast_struct_fields(
    get_column: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source}

    def cast_field(field: StructField) -> Column:
        if source_field := source_fields.get(field.name.lower()):
            return _cast_to_wider_type(
                get_column(source_field.name), source_field.dataType, field.dataType
            )
        return lit(None).cast(field.dataType)

    return [cast_field(field).alias(field.name) for field in target]


def _cast_to_wider_type(value: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    match source, target:
        case StructType(), StructType():
            return when(
                value.isNotNull(),
                struct(_cast_struct_fields(value.getField, source, target)),
            )
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda element: _cast_to_wider_type(
                    element, source.elementType, target.elementType
                ),
            )
        case StructType() | ArrayType() | MapType(), StringType():
            return to_json(value)
    return value.cast(target)
