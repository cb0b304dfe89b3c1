"""Validate cleaned rows against their dataset config and label each row with its failed checks.

``failed_rule`` is empty for a valid row. Otherwise it holds ``;``-separated labels in this order:

* ``required_value:COLUMN`` for each required column that is null or blank
* ``primary_key_null:COLUMN`` for each primary key column that is null or blank
* ``duplicate_primary_key`` unless the row is the first for its key
* ``business_rule:NAME`` for each violated rule
* ``duplicate_value:COLUMNS`` if the row is otherwise valid but duplicates a preceding valid row
  on the deduplication columns, when those differ from the primary key

An unparseable record is labelled only ``malformed_record`` and is excluded from deduplication.
*Row-level checks* are those that do not depend on any other row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from numbers import Number
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, lit, when
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from cupel.config import VIOLATION_OPERATORS, DatasetConfig, QualityRule
from cupel.errors import ConfigError
from cupel.functions import SortKey, any_of, asc, column, desc, is_blank, quote
from cupel.operators.cleaning import filter_parsed
from cupel.operators.dedupe import keep_first_per_key, mark_first
from cupel.operators.lineage import ARRIVAL_NO, FAILED_RULE, RAW_LINE, is_malformed

MALFORMED = "malformed_record"
PASSES_ROW_CHECKS = "is_sound"

# SQL predicates on a labelled row. They are not mutually exclusive.
IS_INVALID = "failed_rule != ''"
IS_DUPLICATE_KEY = (
    "failed_rule LIKE 'duplicate_primary%' OR failed_rule LIKE '%;duplicate_primary%'"
)
IS_DUPLICATE = "failed_rule LIKE 'duplicate%' OR failed_rule LIKE '%;duplicate%'"
HAS_MISSING_VALUE = "failed_rule LIKE 'required%' OR failed_rule LIKE 'primary%'"
VIOLATES_BUSINESS_RULE = (
    "failed_rule LIKE 'business%' OR failed_rule LIKE '%;business%'"
)

# Maps each data quality metric to the predicate for the rows it counts.
QUALITY_COUNTS = {
    "input_records": "true",
    "valid_records": "failed_rule = ''",
    "invalid_records": IS_INVALID,
    "duplicates_removed": IS_DUPLICATE,
    "null_failures": HAS_MISSING_VALUE,
    "business_rule_failures": VIOLATES_BUSINESS_RULE,
}

_DUPLICATE_FLAG = "_repeats"


class _Check(NamedTuple):
    label: str
    fails: Column


def validate_rows(
    df: DataFrame,
    config: DatasetConfig,
    within: Sequence[str] = (),
    earlier: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return all rows with a ``failed_rule`` column listing their failed checks.

    Duplicates are detected separately for each ``within`` group. ``earlier`` holds distinct keys already seen;
    rows that match one are always duplicates. See :func:`~cupel.operators.dedupe.mark_first` for ``stored``.
    """
    config.check_columns(df.columns, config.checked_columns)
    if config.primary_key:
        dedup_all_rows = (
            config.deduplication.scope == "all" and RAW_LINE not in df.columns
        )
        is_candidate = None if dedup_all_rows else is_dedup_candidate(df.schema, config)
        df = _flag_duplicates(
            df, config, [*within, *config.primary_key], is_candidate, earlier, stored
        )
    labelled_df = df.withColumn(
        FAILED_RULE, _build_failure_labels(df.schema, config, col(_DUPLICATE_FLAG))
    ).drop(_DUPLICATE_FLAG)
    return (
        _label_duplicate_values(labelled_df, config, within)
        if config.dedupes_values
        else labelled_df
    )


def split(labelled_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (without ``failed_rule``) and invalid rows (with it)."""
    is_invalid = expr(IS_INVALID)
    return labelled_df.filter(~is_invalid).drop(FAILED_RULE), labelled_df.filter(
        is_invalid
    )


def quality_counts() -> list[Column]:
    """Return the six data quality aggregates over labelled rows, for a single ``agg`` or ``observe`` call."""
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in QUALITY_COUNTS.items()
    ]


def count_outcome_changes(
    before_df: DataFrame, after_df: DataFrame, row_id: str
) -> DataFrame:
    """Count rows whose labels differ between two validation runs, grouped by ``failed_before`` and ``failed_after``.

    Only invalid rows are joined, because a row that is valid in both runs has not changed.
    """
    old_df, new_df = (
        df.filter(IS_INVALID).select(quote(row_id), col(FAILED_RULE).alias(name))
        for name, df in {"failed_before": before_df, "failed_after": after_df}.items()
    )
    return _count_changes(
        old_df.join(new_df, row_id, "full").fillna(
            "", ["failed_before", "failed_after"]
        )
    )


def has_same_dedup_config(before: DatasetConfig, after: DatasetConfig) -> bool:
    """Return whether two configs clean and deduplicate identically, differing at most in row-level checks."""
    with_new_checks = replace(
        before,
        required_columns=after.required_columns,
        quality_rules=after.quality_rules,
    )
    return (
        with_new_checks == after
        and after.deduplication.scope == "all"
        and not after.dedupes_values
    )


def count_row_check_changes(labelled_df: DataFrame, config: DatasetConfig) -> DataFrame:
    """Compute :func:`count_outcome_changes` without a full revalidation. Requires :func:`has_same_dedup_config`."""
    config.check_columns(labelled_df.columns, config.checked_columns)
    df = labelled_df.select(
        FAILED_RULE,
        _build_failure_labels(labelled_df.schema, config, expr(IS_DUPLICATE_KEY)),
    )
    return _count_changes(
        df.toDF("failed_before", "failed_after").filter(
            col("failed_before") != MALFORMED
        )
    )


def passes_row_checks(schema: StructType, config: DatasetConfig) -> Column:
    """Return a predicate for rows that pass all row-level checks. It never evaluates to null."""
    required = dict.fromkeys([*config.required_columns, *config.primary_key])
    failures = [_is_missing(schema, name) for name in required] + [
        check.fails for check in _rule_checks(schema, config)
    ]
    return when(any_of([is_malformed(schema.names), *failures]), False).otherwise(True)


def is_dedup_candidate(schema: StructType, config: DatasetConfig) -> Column:
    """Return a predicate for rows that take part in primary key deduplication."""
    return (
        passes_row_checks(schema, config)
        if config.deduplication.scope == "valid_only"
        else ~is_malformed(schema.names)
    )


def filter_by_row_checks(df: DataFrame, config: DatasetConfig) -> DataFrame:
    """Return the rows that pass all row-level checks, including duplicates."""
    config.check_columns(df.columns, config.checked_columns)
    return filter_parsed(df, passes_row_checks(df.schema, config))


def get_first_row_per_key(df: DataFrame, config: DatasetConfig) -> DataFrame:
    """Deduplicate by primary key and record in ``is_sound`` whether each retained row passes the row-level checks."""
    config.check_columns(df.columns, config.checked_columns)
    passing_first = (
        desc(PASSES_ROW_CHECKS) if config.deduplication.scope == "valid_only" else []
    )
    flagged_df = df.withColumn(PASSES_ROW_CHECKS, passes_row_checks(df.schema, config))
    return keep_first_per_key(
        flagged_df, config.primary_key, passing_first + _dedup_sort_keys(df, config)
    )


def get_valid_rows(df: DataFrame, config: DatasetConfig) -> DataFrame:
    """Return only valid rows. Rejected rows are not reported, so duplicates can be dropped before the shuffle."""
    if not config.primary_key or config.dedupes_values or RAW_LINE in df.columns:
        return split(validate_rows(df, config))[0]
    return (
        get_first_row_per_key(df, config)
        .filter(PASSES_ROW_CHECKS)
        .drop(PASSES_ROW_CHECKS)
    )


def _build_failure_labels(
    schema: StructType, config: DatasetConfig, is_duplicate_key: Column
) -> Column:
    duplicate_check = (
        [_Check("duplicate_primary_key", is_duplicate_key)]
        if config.primary_key
        else []
    )
    checks = (
        _missing_value_checks(schema, config)
        + duplicate_check
        + _rule_checks(schema, config)
    )
    labels = concat_ws(";", *(when(check.fails, check.label) for check in checks))
    return when(is_malformed(schema.names), MALFORMED).otherwise(labels)


def _count_changes(labels_df: DataFrame) -> DataFrame:
    changed_df = labels_df.filter("failed_before != failed_after")
    return changed_df.groupBy("failed_before", "failed_after").agg(
        count("*").alias("row_count")
    )


def _dedup_sort_keys(df: DataFrame, config: DatasetConfig) -> list[SortKey]:
    """Return sort keys that define a total order over duplicates. The first row in this order is kept."""
    dedup = config.deduplication
    latest_first = desc(config.timestamp_column) if dedup.keep == "latest" else []
    order = latest_first + asc(
        *dict.fromkeys(
            [*dedup.tie_break, *config.sequence_columns, *_row_id_columns(df, config)]
        )
    )
    config.check_columns(df.columns, (key.name for key in order))
    return order


def _row_id_columns(df: DataFrame, config: DatasetConfig) -> Sequence[str]:
    if ARRIVAL_NO in df.columns:
        return [ARRIVAL_NO]
    if not config.sequence_columns:
        raise ConfigError(
            f"Dataset '{config.name}' has no row order: load it into Bronze, or name unique sequence_columns"
        )
    return config.sequence_columns


def _flag_duplicates(
    df: DataFrame,
    config: DatasetConfig,
    keys: Sequence[str],
    is_candidate: Column | None,
    earlier: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Flag rows that duplicate a preceding row on ``keys``. Non-candidate rows are never flagged."""
    order = _dedup_sort_keys(df, config)
    row_id_cols = _row_id_columns(df, config)
    is_dup = ~col("_is_first")
    if is_candidate is not None:
        df = df.withColumn("_competes", is_candidate)
        order = desc("_competes") + order
        is_dup = is_dup & is_candidate
    flagged_df = mark_first(df, keys, order, row_id_cols, "_is_first", earlier, stored)
    return flagged_df.withColumn(_DUPLICATE_FLAG, is_dup).drop("_is_first", "_competes")


def _label_duplicate_values(
    labelled_df: DataFrame, config: DatasetConfig, within: Sequence[str]
) -> DataFrame:
    dedup_cols = config.deduplication.columns
    is_exempt = any_of(
        [
            expr(IS_INVALID),
            *(_is_missing(labelled_df.schema, name) for name in dedup_cols),
        ]
    )
    flagged_df = _flag_duplicates(
        labelled_df, config, [*within, *dedup_cols], ~is_exempt
    )
    label = when(
        col(_DUPLICATE_FLAG), "duplicate_value:" + ",".join(dedup_cols)
    ).otherwise(col(FAILED_RULE))
    return flagged_df.withColumn(FAILED_RULE, label).drop(_DUPLICATE_FLAG)


def _is_missing(schema: StructType, name: str) -> Column:
    return (
        is_blank(name)
        if isinstance(schema[name].dataType, StringType)
        else isnull(quote(name))
    )


def _missing_value_checks(schema: StructType, config: DatasetConfig) -> list[_Check]:
    columns = {
        "required_value": config.required_columns,
        "primary_key_null": config.primary_key,
    }
    return [
        _Check(f"{kind}:{name}", _is_missing(schema, name))
        for kind in columns
        for name in columns[kind]
    ]


def _rule_checks(schema: StructType, config: DatasetConfig) -> list[_Check]:
    return [
        _Check(
            f"business_rule:{rule.name}",
            _violates_rule(rule, schema[rule.column].dataType),
        )
        for rule in config.quality_rules
    ]


def _violates_rule(rule: QualityRule, column_type: DataType) -> Column:
    """Return a predicate for rows that violate ``rule``.

    String columns are cast to double for a numeric bound. Any other bound is converted to the column's type.
    """
    violates = VIOLATION_OPERATORS[rule.operator]
    value = column(rule.column)
    if isinstance(rule.value, Number):
        return violates(
            value.try_cast("double") if isinstance(column_type, StringType) else value,
            rule.value,
        )
    if not isinstance(column_type, TimestampType):
        return violates(value, lit(str(rule.value)).try_cast(column_type))
    try:
        bound = datetime.fromisoformat(str(rule.value))
    except ValueError:
        raise ConfigError(
            f"Rule '{rule.name}' compares a time with '{rule.value}'"
        ) from None
    return violates(value, bound if bound.tzinfo else bound.replace(tzinfo=UTC))
