"""Read JSON sources whose layout varies by file: JSON Lines or a single document."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    forall,
    isnotnull,
    lit,
    ltrim,
    min_by,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from cupel.config import Source
from cupel.errors import ConfigError
from cupel.functions.json_text import (
    parse_leading_json_object,
    parse_json_array,
    parse_json_object,
)
from cupel.operators.schemas import widest_schema
from cupel.sources.scans import (
    CORRUPT_RECORD,
    FILE,
    Scan,
    listing_options,
    with_corrupt_record_field,
)

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def json_scans(spark: SparkSession, source: Source) -> list[Scan]:
    """Build one scan per layout found in the source, all with the same schema.

    A document is an array of objects, or one object whose opening brace is on its own line. An unparseable line is a
    corrupt record. An unparseable document fails the read because its record count is unknown. A file that does not
    match the configured layout also fails. Multiple records on one line and field names that differ only by case are
    rejected too, because Spark would silently drop data.
    """
    layouts = _paths_by_layout(spark, source)
    base_options = (
        {"basePath": source.path}
        if len(layouts) > 1 and not _GLOB_METACHARACTERS.search(source.path)
        else {}
    )
    if source.schema:
        schema = StructType.fromDDL(source.schema)
    else:
        # Infer case-sensitively to expose case conflicts. Clone the session so concurrent loads are unaffected.
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        session.conf.set("spark.sql.caseSensitive", True)
        schemas = [
            session.read.options(**_reader_options(source, is_document) | base_options)
            .json(paths)
            .schema
            for is_document, paths in layouts
        ]
        _check_case_conflicts(source, schemas)
        schema = reduce(widest_schema, schemas, StructType())
    if schema.names == [CORRUPT_RECORD]:
        raise ConfigError(f"No record in {source.path} is well-formed JSON")
    return [
        json_scan(source, schema, is_document, paths, **base_options)
        for is_document, paths in layouts
    ]


def json_scan(
    source: Source,
    schema: StructType,
    is_document: bool,
    paths: list[str],
    **options: str,
) -> Scan:
    """Build a scan for JSON files with a known layout."""
    make_scan = partial(
        Scan,
        "json",
        paths,
        with_corrupt_record_field(schema),
        _reader_options(source, is_document) | options,
    )
    return make_scan(_fail_on_corrupt_documents) if is_document else make_scan()


def _reader_options(source: Source, is_document: bool) -> dict:
    defaults = {"multiLine": is_document, "primitivesAsString": not source.infer_schema}
    return {**defaults, **source.options, "columnNameOfCorruptRecord": CORRUPT_RECORD}


def _check_case_conflicts(source: Source, schemas: list[StructType]) -> None:
    seen_names: dict[str, str] = {}
    for name in sorted(
        {name for schema in schemas for name in _iter_field_paths(schema)}
    ):
        if (existing_name := seen_names.setdefault(name.lower(), name)) != name:
            raise ConfigError(
                f"{source.path} spells one name both {existing_name} and {name}; nothing was loaded"
            )


def _iter_field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from _iter_field_paths(field.dataType, f"{prefix}{field.name}.")


def _paths_by_layout(
    spark: SparkSession, source: Source
) -> list[tuple[bool, list[str]]]:
    """Return ``(is_document, paths)`` pairs, detecting each file's layout from its first non-blank line."""
    if any(
        name.lower().startswith(("encoding", "charset", "multiline"))
        for name in source.options
    ):
        if source.multiline is None:
            raise ConfigError(
                f"With these options the layout of {source.path} cannot be told; set source.multiline"
            )
        return [(source.multiline, [source.path])]

    lines = spark.read.options(**listing_options(source.options)).text(source.path)
    line = col("value")
    position = "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL)"
    starts_document = coalesce(
        min_by(line.rlike(r"^\s*(\[|\{\s*$)"), "position"), lit(False)
    )
    file_flags = (
        lines.filter(line.rlike(r"\S"))
        .selectExpr(
            f"_metadata.file_path AS {FILE}", "value", f"{position} AS position"
        )
        .groupBy(FILE)
        .agg(starts_document, bool_or(_has_second_record(line)))
    )
    files: dict[bool, list[str]] = {}
    for file, is_document, has_multi_record_line in sorted(file_flags.collect()):
        if has_multi_record_line and not is_document:
            raise ConfigError(
                f"{unquote(file)} has several JSON records on one line; nothing was loaded"
            )
        files.setdefault(is_document, []).append(
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(file))
        )
    if source.multiline is not None and (
        mismatched_paths := files.get(not source.multiline)
    ):
        raise ConfigError(
            f"{mismatched_paths[0]} does not have the configured JSON layout"
        )
    if True in files and not any(
        name.lower().startswith("allow") for name in source.options
    ):
        _check_documents(spark, files[True])
    return list(files.items()) if len(files) > 1 else [(True in files, [source.path])]


def _has_second_record(line: Column) -> Column:
    """Flag lines with content after the first object. Only lines that appear to have adjacent objects are parsed."""
    has_more = (
        parse_leading_json_object(line).isNotNull()
        & parse_json_object(rtrim(line, lit(", \t"))).isNull()
    )
    return when(line.rlike(r"\}[\s,\ufeff]*+\{"), has_more).otherwise(False)


def _check_documents(spark: SparkSession, paths: list[str]) -> None:
    text = ltrim("value", lit("\ufeff"))
    is_array_of_objects = forall(
        parse_json_array(text, "string"), lambda element: element.startswith("{")
    )
    is_valid = coalesce(is_array_of_objects, parse_json_object(text).isNotNull())
    if (
        corrupt := spark.read.text(paths, wholetext=True)
        .filter(~is_valid)
        .select("_metadata.file_path")
        .collect()
    ):
        raise ConfigError(
            f"{unquote(min(corrupt)[0])} is not a well-formed JSON array of records; nothing was loaded"
        )


def _fail_on_corrupt_documents(rows: DataFrame) -> DataFrame:
    """Fail on corrupt documents, since Spark cannot identify the records that violate the schema and may drop others."""
    error = raise_error(
        concat(FILE, lit(" is not a JSON document with the expected columns"))
    )
    return rows.withColumn(
        CORRUPT_RECORD, when(isnotnull(CORRUPT_RECORD), error).cast("string")
    )
