"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel import DatasetConfig, load_configs

# Simulate large tables by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Fixtures used to compare jobs with their reference SQL, mapped to their Spark config overrides.
SHOPS = {"sample_shop": {}, "hostile_shop": LARGE_SCALE_CONF, "empty_shop": {}}

UNSCALABLE_OPERATORS = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas"


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame whose size is known to the optimizer. Naive timestamps are treated as UTC."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalised to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last, with NaN after all other numbers."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        values = ["NaN" if value != value else value for value in values]
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted((tuple(map(_normalise_value, row)) for row in rows), key=sort_key)


def query(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        relation = connection.sql(statement)
        return list(relation.columns), sort_rows(relation.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = query(data_dir, statement)
    assert df.columns == columns
    actual = collect_sorted(df)
    assert len(actual) == len(expected)
    assert [
        pair
        for pair in zip(actual, expected, strict=True)
        if not all(map(_values_match, *pair))
    ][:3] == []


def compare_with_sql(
    request: pytest.FixtureRequest,
    jobs: Mapping[str, Callable[..., DataFrame]],
    statements: Mapping[str, str],
) -> dict[str, Future]:
    """Concurrently compare the selected tests' jobs with their reference SQL on the shop fixture ``request.param``."""
    spark = request.getfixturevalue("spark")
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]

    def check_job(name: str) -> None:
        result_df = jobs[name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, statements[name])
        assert re.findall(UNSCALABLE_OPERATORS, get_executed_plan(result_df)) == []

    with settings(spark, SHOPS[request.param]), ThreadPoolExecutor(5) as pool:
        job_names = dict.fromkeys(
            test.callspec.params["name"] for test in selected_tests
        )
        return {name: pool.submit(check_job, name) for name in job_names}


def dataset(**fields: Any) -> DatasetConfig:
    """Build the config for a dataset named ``things``, overriding the defaults with ``fields``."""
    defaults = {
        "dataset_name": "things",
        "source": {"path": "things.csv", "format": "csv"},
        "required_columns": [],
    }
    return load_configs({**defaults, **fields})["things"]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS no")
        .groupBy("no")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def _normalise_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
