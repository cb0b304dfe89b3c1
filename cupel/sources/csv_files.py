"""Read CSV files, isolating corrupt records and preserving their raw text."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cupel.config import Source
from cupel.errors import ConfigError
from cupel.functions import quoted
from cupel.sources.scans import CORRUPT_RECORD, FILE, Scan, with_corrupt_record_field

# RFC 4180: a header, and quotes that are escaped by doubling rather than by a backslash.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Using Unicode noncharacters as the separator and quote makes the CSV reader return each line as a single field.
_RAW_LINE_OPTIONS = {
    "sep": "\uffff",
    "quote": "\ufffe",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def csv_scan(spark: SparkSession, source: Source) -> Scan:
    """Build a CSV scan. Unless the source is ``multiline``, each line is one record, so large files are splittable.

    A record is corrupt if it has an unclosed quote, a different field count from the header, or a value that does not
    match its declared type. A file whose header differs from the schema, or from the other files, fails the read
    rather than shifting its values into the wrong columns.
    """
    options = _reader_options(source)
    if source.schema:
        schema = StructType.fromDDL(source.schema)
    else:
        schema = (
            spark.read.options(**{"inferSchema": source.infer_schema, **options})
            .csv(source.path)
            .schema
        )
    parse_options = {**options, "columnNameOfCorruptRecord": CORRUPT_RECORD}
    if _get_option(options, "multiLine") == "true" or not schema.names:
        header_options = (
            {"enforceSchema": True} if _has_auto_generated_names(schema.names) else {}
        )
        return Scan(
            "csv",
            [source.path],
            with_corrupt_record_field(schema),
            parse_options | header_options,
        )

    line_reader = spark.read.options(**options | _RAW_LINE_OPTIONS)
    has_files = (
        not source.schema
        or line_reader.schema("line string").csv(source.path).inputFiles()
    )
    inferred = (
        spark.read.options(**options | _RAW_LINE_OPTIONS).csv(source.path).schema
        if has_files
        else StructType()
    )
    # The first column's name is the entire header line. Any others are partition columns from directory names.
    data_schema = StructType(
        [field for field in schema if field.name not in inferred.names[1:]]
    )
    expected_header = _separator(options).join(data_schema.names)
    line_schema = (
        inferred if inferred.names else StructType().add(expected_header, "string")
    )
    if source.schema and (
        _get_option(options, "header"),
        _get_option(options, "enforceSchema"),
    ) == ("true", "false"):
        if re.sub(r"[\s\"']", "", line_schema.names[0].lower()) != re.sub(
            r"[\s\"']", "", expected_header.lower()
        ):
            raise ConfigError(
                f"The CSV header in {source.path} is not the declared {expected_header}"
            )
    parse = partial(_parse_lines, schema=data_schema, options=parse_options)
    return Scan("csv", [source.path], line_schema, options | _RAW_LINE_OPTIONS, parse)


def check_quotes(spark: SparkSession, source: Source) -> None:
    """Raise ``ConfigError`` if a stray quote in a ``multiline`` source would merge later records into one value.

    A quote is stray if it is open at the end of its line and then never closes, or closes in the middle of a field.
    Files in UTF-16 or UTF-32 cannot be read line by line, so they are not checked.
    """
    options = {
        "quote": '"',
        "encoding": source.options.get("charset", "UTF-8"),
        **_reader_options(source),
    }
    quote = str(options["quote"])
    line_readable = not _get_option(options, "encoding").startswith(
        ("utf-16", "utf-32")
    )
    if _get_option(options, "multiLine") != "true" or not quote or not line_readable:
        return
    line_options = {
        **_RAW_LINE_OPTIONS,
        "multiLine": False,
        "header": False,
        "mode": "PERMISSIVE",
    }
    lines = (
        spark.read.options(**options)
        .options(**line_options)
        .csv(source.path, "line string")
    )
    if file := _find_stray_quotes(lines, quote, options).agg(F.min(FILE)).first()[0]:
        raise ConfigError(
            f"A stray quote hides where the records of {unquote(file)} end; nothing was loaded"
        )


def _find_stray_quotes(
    lines: DataFrame, quote: str, options: Mapping[str, Any]
) -> DataFrame:
    """Return the ``FILE`` of each line that ends inside a stray quote. Only three flags per quoted line are shuffled.

    Most lines end in the same quote state whether they start inside or outside quotes. The rest preserve or toggle it,
    so the state after any line is derived from the last line with a known end state and the number of toggles since.
    """
    quote_re, content_re, sep_re = _dialect_patterns(quote, options)
    balanced_re = rf"(?s)^(?:(?:{quote_re}{content_re}{quote_re}|(?!{quote_re}))(?:(?!{sep_re}).)*+(?:{sep_re}|\z))*+\z"
    line = col("line")
    flags = lines.filter(line.contains(quote)).select(
        col("_metadata.file_path").alias(FILE),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        (~line.rlike(balanced_re)).alias("opens"),
        (~concat(lit(quote), line).rlike(balanced_re)).alias("leaves_open"),
        line.rlike(rf"(?s)^{content_re}{quote_re}(?! *+(?:{sep_re}|\z))").alias(
            "closes_midway"
        ),
    )
    window = Window.partitionBy(FILE).orderBy("place")
    base_state = last(
        expr("if(opens = leaves_open, opens != flipped, NULL)"), ignorenulls=True
    ).over(window)
    is_open = coalesce(base_state, lit(False)) != col("flipped")
    return (
        flags.withColumn(
            "flipped", expr("count_if(opens AND NOT leaves_open)").over(window) % 2 == 1
        )
        .select(
            FILE,
            (is_open & lead("closes_midway", default=True).over(window)).alias(
                "is_stray"
            ),
        )
        .filter("is_stray")
    )


def _reader_options(source: Source) -> dict[str, Any]:
    return {
        **CSV_DIALECT,
        "multiLine": bool(source.multiline),
        "enforceSchema": False,
        **source.options,
    }


def _parse_lines(
    lines: DataFrame, schema: StructType, options: Mapping[str, Any]
) -> DataFrame:
    extra_columns = lines.columns[1:]
    line = col(CORRUPT_RECORD)
    fields = col("_fields")
    parse_options = {
        name: str(value) for name, value in options.items() if name.lower() != "header"
    }
    parsed = from_csv(line, with_corrupt_record_field(schema).toDDL(), parse_options)
    # Spark's parser silently closes a quote that is still open at the end of the line.
    quote = str(options.get("quote", '"'))
    has_stray_quote = (
        line.contains(quote) & ~line.rlike(_valid_quoting_pattern(quote, options))
        if quote
        else lit(False)
    )
    corrupt_record = when(
        fields[CORRUPT_RECORD].isNotNull() | has_stray_quote, line
    ).alias(CORRUPT_RECORD)
    return (
        lines.toDF(CORRUPT_RECORD, *extra_columns)
        .withColumn("_fields", parsed)
        .select(
            *(fields[name].alias(name) for name in schema.names),
            *quoted(extra_columns),
            corrupt_record,
        )
    )


def _valid_quoting_pattern(quote: str, options: Mapping[str, Any]) -> str:
    """Return a regex matching lines in which every field that starts with a quote also ends with one."""
    quote_re, content_re, sep_re = _dialect_patterns(quote, options)
    return rf"(?s)^(?:(?:{quote_re}{content_re}{quote_re} *+|(?!{quote_re})(?:(?!{sep_re}).)*+)(?:{sep_re}|\z))*+\z"


def _dialect_patterns(quote: str, options: Mapping[str, Any]) -> tuple[str, str, str]:
    """Return regexes for the quote character, the content of a quoted field, and the separator."""
    quote_re, escape_re, sep_re = (
        rf"\Q{text}\E"
        for text in (quote, options["escape"] or quote, _separator(options))
    )
    return (
        quote_re,
        rf"(?:{escape_re}{quote_re}|{escape_re}{escape_re}|(?!{quote_re}).)*+",
        sep_re,
    )


def _separator(options: Mapping[str, Any]) -> str:
    return str(options.get("sep", options.get("delimiter", ","))).replace(r"\t", "\t")


def _get_option(options: Mapping[str, Any], name: str) -> str:
    """Return an option's last value, lowercased. Spark treats option names and booleans as case-insensitive."""
    return {key.lower(): str(value).lower() for key, value in options.items()}[
        name.lower()
    ]


def _has_auto_generated_names(names: Sequence[str]) -> bool:
    """Return whether Spark renamed blank or duplicate CSV header names, which prevents header validation."""
    stems = [
        name.removesuffix(str(index)).lower()
        for index, name in enumerate(names)
        if name.endswith(str(index))
    ]
    return "_c" in stems or len(stems) > len(set(stems))
