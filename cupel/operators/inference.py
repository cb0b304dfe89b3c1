"""Infer column types and generate draft configs from uploaded records, for all datasets at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    element_at,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    startswith,
    struct,
    substring_index,
    when,
)

from cupel.functions import MONEY, hashed_first, non_blank, read_time
from cupel.functions.casts import DATE_PATTERN, NUMBER_PATTERN
from cupel.operators.cleaning import filter_parsed
from cupel.storage.scratch import materialize

# Minimum fractions of records or values. They are below 1 so that draft configs tolerate dirty data.
REQUIRED_THRESHOLD = 0.9
UNIQUENESS_THRESHOLD = 0.8
CAST_SUCCESS_THRESHOLD = 0.8
# A column missing from the latest file is expected to reappear if at least this fraction of all records populate it.
RECURRENCE_THRESHOLD = 0.1

_ID_NAME_PATTERN = r"(?i)(^|[_ ])(id|key|no|code)\z"


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer, per ``dataset_name`` and column, the narrowest type that fits every value in the well-formed records.

    Unlike per-file inference, the result does not depend on file order or on how records are split across files.
    """
    candidate_types = [
        when(bool_and(check), name)
        for name, check in _build_type_checks().items()
        if name != MONEY
    ]
    return (
        _explode_cells(records_df)
        .groupBy("dataset_name", "column_name")
        .agg(
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            count("value").alias("value_count"),
            expr("count_if(NOT is_bad AND value IS NULL) AS null_count"),
        )
    )


def draft_configs(records_df: DataFrame) -> DataFrame:
    """Generate a draft config for user review for each dataset with at least one well-formed record.

    The latest file with such a record becomes the source, and the distinct records of all files are profiled. To
    allow for schema drift, a column missing from the source keeps its cast in case it reappears, but nothing depends
    on it. ``config`` holds the full draft as JSON, which ``load_configs`` can read as YAML.
    """
    record_cols = ["dataset_name", "column_names", "cell_values", "is_bad"]
    distinct_records_df = materialize(
        filter_parsed(records_df, ~col("is_bad"))
        .groupBy(hashed_first(record_cols))
        .agg(
            F.max(struct("uploaded_at", "file_id", "file_name", "file_format")).alias(
                "file"
            )
        )
        .select(*record_cols, "file")
    )
    datasets_df = distinct_records_df.groupBy("dataset_name").agg(
        count("*").alias("records"), F.max("file").alias("source")
    )
    column_profiles_df = _classify_columns(
        _compute_column_stats(distinct_records_df).join(datasets_df, "dataset_name")
    )

    # The collected lists stay small: each holds only the column names of one config.
    drafts_df = column_profiles_df.groupBy("dataset_name", "source", "records").agg(
        expr(
            "array_compact(array(min_by(column_name, key_preference) FILTER (WHERE can_be_key))) AS primary_key"
        ),
        expr(
            "sort_array(collect_list(column_name) FILTER (WHERE is_required)) AS required_columns"
        ),
        expr(
            "sort_array(collect_list(struct(column_name, type)) FILTER (WHERE type IS NOT NULL)) AS casts"
        ),
        expr(
            "min(struct(is_absent, -filled, column_name)) FILTER (WHERE type = 'timestamp') AS clock"
        ),
    )
    return drafts_df.selectExpr(
        "dataset_name",
        "source.file_id",
        "source.file_format",
        "records AS distinct_records",
        "array_join(primary_key, ',') AS primary_key",
        "array_join(required_columns, ',') AS required_columns",
        "to_json(map_from_entries(casts)) AS type_casts",
        "clock.column_name AS timestamp_column",
        """to_json(struct(
            struct(dataset_name AS name) AS dataset,
            struct(source.file_name AS path, source.file_format AS format) AS source,
            primary_key,
            required_columns,
            clock.column_name AS timestamp_column,
            map_from_entries(casts) AS type_casts,
            struct(primary_key AS columns, if(NOT clock.is_absent, 'latest', 'first') AS keep) AS deduplication,
            struct(false AS enabled) AS incremental
        )) AS config""",
    )


def _build_type_checks() -> dict[str, Column]:
    """Map each candidate type, narrowest first, to a check that the untrimmed ``value`` fits it (null for nulls)."""
    value = col("value")
    is_integer = value.rlike(r"^[+-]?\d+\z")
    return {
        "int": is_integer & _cast_succeeded(value.try_cast("int")),
        "bigint": is_integer & _cast_succeeded(value.try_cast("bigint")),
        MONEY: value.rlike(r"^[+-]?\d{1,10}(\.\d\d?)?\z"),
        "double": value.rlike(rf"^{NUMBER_PATTERN}([eE][+-]?\d+)?\z"),
        "boolean": value.rlike(r"^(?i)(true|false)\z"),
        "date": value.rlike(rf"^{DATE_PATTERN}\z")
        & _cast_succeeded(value.try_cast("date")),
        "timestamp": _cast_succeeded(read_time("value")),
    }


def _cast_succeeded(cast_result: Column) -> Column:
    """Return whether ``value`` was cast successfully, or null if ``value`` is null."""
    return when(isnotnull("value"), isnotnull(cast_result))


def _explode_cells(records_df: DataFrame) -> DataFrame:
    """Explode to one row per record and distinct ``column_name``. ``value`` is null for malformed records."""
    return (
        records_df.select(
            "*", posexplode("column_names").alias("_index", "column_name")
        )
        .filter("array_position(column_names, column_name) = _index + 1")
        .withColumn("value", when(~col("is_bad"), get("cell_values", "_index")))
    )


def _compute_column_stats(records_df: DataFrame) -> DataFrame:
    """Compute, per dataset and column, the latest ``file`` containing it, its value counts and its ``best_type``.

    The best type is the one that matches the most values, with ties going to the narrowest.
    """
    type_checks = _build_type_checks()
    value_counts_df = (
        _explode_cells(records_df)
        .withColumn("value", non_blank("value"))
        .groupBy("dataset_name", "column_name", "value")
        .agg(count("value").alias("filled"), F.max("file").alias("file"))
    )
    column_stats_df = value_counts_df.groupBy("dataset_name", "column_name").agg(
        F.max("file").alias("file"),
        F.sum("filled").alias("filled"),
        count("value").alias("distinct_values"),
        array(
            *(
                F.sum(when(check, value_counts_df["filled"]))
                for check in type_checks.values()
            )
        ).alias("fitting"),
    )
    best_type_index = array_position("fitting", array_max("fitting")).cast("int")
    return column_stats_df.withColumn(
        "best_type", element_at(lit(list(type_checks)), best_type_index)
    )


def _classify_columns(column_stats_df: DataFrame) -> DataFrame:
    """Add each column's ``type`` and the ``is_absent`` (from the source), ``is_required`` and ``can_be_key`` flags."""
    name = col("column_name")
    non_blank_count = col("filled")
    record_count = col("records")
    is_id_name = name.rlike(_ID_NAME_PATTERN)
    is_dataset_id_name = is_id_name & startswith(
        "dataset_name", substring_index(name, "_", 1)
    )
    is_present = col("file") == col("source")
    is_expected = is_present | (non_blank_count >= RECURRENCE_THRESHOLD * record_count)
    # Keep id columns as strings to preserve leading zeros.
    should_cast = (
        (array_max("fitting") >= CAST_SUCCESS_THRESHOLD * non_blank_count)
        & ~is_id_name
        & is_expected
    )
    is_unique = col("distinct_values") >= UNIQUENESS_THRESHOLD * record_count
    return column_stats_df.withColumn(
        "type", when(should_cast, col("best_type"))
    ).withColumns(
        {
            "is_absent": ~is_present,
            "is_required": is_present
            & (non_blank_count >= REQUIRED_THRESHOLD * record_count),
            "can_be_key": is_present
            & is_unique
            & expr("type IS NULL OR type IN ('int', 'bigint')"),
            # In small samples many columns are unique by chance, so prefer id-like names over cardinality.
            "key_preference": struct(
                ~is_dataset_id_name, ~is_id_name, -col("distinct_values"), name
            ),
        }
    )
