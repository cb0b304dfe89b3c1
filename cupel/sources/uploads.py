"""Split uploaded files, each stored in full in the ``file_text`` column, into records.

Every file has its own schema, so a record is a pair of arrays, ``column_names`` and ``cell_values``.
This lets one Spark job parse any number of files with different schemas, using only built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    lower,
    map_values,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    to_json,
    transform,
    when,
)

from cupel.functions import quoted
from cupel.functions.json_text import (
    parse_json_array,
    parse_json_object,
    shield_numbers,
    unshield_numbers,
)
from cupel.operators.skew import repartition_small_input

_LINE_END = r"\r?\n"
# Matches a quoted field (with quotes escaped by doubling), or anything up to the next comma.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def with_format(uploads: DataFrame) -> DataFrame:
    """Add ``file_format`` from the case-insensitive extension of ``file_name``: ``csv``, ``json`` or null."""
    extension = regexp_substr("file_name", lit(r"(?i)(?<=\.)(csv|json)\z"))
    return uploads.withColumn("file_format", lower(extension))


def split_records(
    files: DataFrame, keep_empty_files: bool = False, keep_texts: bool = False
) -> DataFrame:
    """Explode ``file_text`` into one row per record, keeping the other columns. Requires a ``file_format`` column.

    Adds a 1-based ``record_no``, ``column_names``, ``cell_values``, ``is_bad`` and ``record_text``, which is null for
    a valid record unless ``keep_texts`` is set.

    A CSV record is a non-empty line after the header, and is bad if its field count differs from the header's.
    A JSON record is an element of the file's array or else a non-blank line, and is bad if it is not a
    well-formed object. An unparseable array is one bad record. With ``keep_empty_files``, a file
    without records yields one row with a null ``record_no`` and the column names from its header, if any.
    """
    extra_columns = quoted(name for name in files.columns if name != "file_text")
    is_csv = expr("file_format = 'csv'")
    is_json = expr("file_format = 'json'")
    text = col("file_text")
    record = col("record_text")

    split_files = files.select(
        *extra_columns,
        when(is_csv, _csv_lines(text))
        .when(is_json, _json_records(text))
        .alias("_pieces"),
    )
    with_header = split_files.withColumn(
        "_header", when(is_csv, _csv_fields(get("_pieces", 0)))
    )
    record_texts = F.slice(
        "_pieces", when(is_csv, 2).otherwise(1), array_size("_pieces")
    )
    explode = posexplode_outer if keep_empty_files else posexplode
    records = with_header.select(
        *extra_columns, "_header", explode(record_texts).alias("_index", "record_text")
    )

    parsed = repartition_small_input(records).withColumns(
        {
            "_fields": when(is_csv, _csv_fields(record)),
            "_object": when(is_json, parse_json_object(record)),
        }
    )
    parsed = parsed.withColumn(
        "_members", transform(map_values("_object"), unshield_numbers)
    )
    return parsed.selectExpr(
        *extra_columns,
        "_index + 1 AS record_no",
        "coalesce(_header, map_keys(_object)) AS column_names",
        "coalesce(_members, transform(_fields, field -> nullif(field, ''))) AS cell_values",
        "if(_index IS NULL, NULL, coalesce(array_size(_fields) != array_size(_header), _object IS NULL)) AS is_bad",
        "record_text",
    ).withColumn(
        "record_text", when(col("is_bad") | lit(keep_texts), unshield_numbers(record))
    )


def cell(name: str) -> Column:
    """Return a record's value for the first column that exactly matches ``name``, or null."""
    return get("cell_values", array_position("column_names", name).cast("int") - 1)


def csv_header(text: Column) -> Column:
    """Return the parsed CSV header (the first non-empty line) in a one-element array, or an empty array if absent."""
    return transform(F.slice(_csv_lines(text), 1, 1), _csv_fields)


def _csv_lines(text: Column) -> Column:
    return array_remove(split(text, _LINE_END), "")


def _csv_fields(line: Column) -> Column:
    """Split a CSV line into fields. ``from_csv`` needs the field count up front, but here it varies by file."""

    def unquote_field(field: Column) -> Column:
        content = substring(field, 2, length(field) - 2)
        return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
            field
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(fields, unquote_field)).otherwise(
        split(line, ",")
    )


def _json_records(text: Column) -> Column:
    """Split JSON text into its array elements or non-blank lines, preserving full numeric precision.

    Elements are parsed as variants, which preserves the quotes around a string that itself contains JSON.
    Variants reject duplicate keys, so such arrays fall back to being parsed as strings.
    """
    escaped_text = shield_numbers(text)
    variant_elements = transform(
        parse_json_array(escaped_text, "variant"), lambda value: to_json(value)
    )
    elements = coalesce(
        variant_elements, parse_json_array(escaped_text, "string"), array(text)
    )
    lines = F.filter(split(text, _LINE_END), lambda line: line.rlike(r"\S"))
    return when(text.rlike(r"^\s*\["), elements).otherwise(
        transform(lines, shield_numbers)
    )
