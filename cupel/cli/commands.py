"""CLI command handlers. Each function's name is the subcommand name, and its docstring is the help text."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import asdict, replace
from inspect import signature
from pathlib import Path

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cupel.config import DatasetConfig, Source, load_configs, select_datasets
from cupel.errors import ConfigError, summarize_error
from cupel.jobs.catalog import discover_jobs
from cupel.operators.profiling import profile_columns, rank_key_candidates
from cupel.plans import runner
from cupel.plans.gold import export_star_to_database
from cupel.plans.onboarding import draft_source_config, preview_source
from cupel.plans.partitioning import partition_by_month
from cupel.settings import Settings
from cupel.shop.audit import audit_star, audit_zones
from cupel.shop.demo_data import write_demo_sources
from cupel.shop.model import SHOP_CONFIG, SHOP_STAR
from cupel.sources.files import read_source
from cupel.sources.jdbc import Database
from cupel.storage.run_log import new_run_id
from cupel.streaming.inbox import FileStreamSource
from cupel.streaming.loads import start_upsert, start_validation

INSPECTIONS = {
    "preview": preview_source,
    "columns": lambda spark, source: profile_columns(
        {"source": read_source(spark, source)}
    ),
    "keys": lambda spark, source: rank_key_candidates(
        {"source": read_source(spark, source)}
    ),
}
STREAMING_LOADS = {"upsert": start_upsert, "validate": start_validation}


def generate(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Write demo source files with known data quality issues."""
    output_dir = arguments.output_dir or settings.demo_dir
    if not output_dir:
        raise ConfigError("Give --output-dir, or paths.demo in the settings")
    overrides = {
        name: value
        for name in asdict(settings.demo)
        if (value := getattr(arguments, name)) is not None
    }
    _save_or_show(
        write_demo_sources(
            spark, replace(settings.demo, **overrides), output_dir, arguments.replace
        ),
        arguments,
    )


def inspect(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Preview or profile a source before configuring it."""
    _save_or_show(
        INSPECTIONS[arguments.what](spark, _source_from_args(arguments)).drop(
            "dataset"
        ),
        arguments,
    )


def configure(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Print a draft dataset config inferred from a source's records."""
    name = arguments.name or Path(arguments.path).stem
    draft_config = draft_source_config(
        spark, name, _source_from_args(arguments), arguments.key, arguments.require
    )
    print(yaml.safe_dump(draft_config, sort_keys=False, allow_unicode=True), end="")


def run(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Run one or all pipeline stages."""
    result = runner.run(
        settings.lakehouse(spark, arguments.lake),
        arguments.stage,
        mode=arguments.mode or settings.mode,
        config=arguments.config,
        source_dir=_resolve_source_dir(settings, arguments),
        generate=settings.demo if arguments.generate else None,
        datasets=arguments.dataset,
        run_id=arguments.run_id,
        retries=arguments.retries,
        retry_delay_seconds=arguments.retry_delay,
    )
    for stage, report in result.reports.items():
        print(f"Run {result.run_id}, stage {stage}")
        report.show(report.count(), truncate=False)


def stream(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Stream new files from one dataset's source directory, ingesting each file once."""
    lake, (config, *extra_configs) = settings.lakehouse(
        spark, arguments.lake
    ), _load_selected_configs(settings, arguments)
    if extra_configs:
        raise ConfigError("A stream loads one dataset; choose it with --dataset")
    stream_source = FileStreamSource.of(spark, config.source, arguments.poll)
    STREAMING_LOADS[arguments.load](
        lake, stream_source, config, arguments.run_id or new_run_id()
    ).awaitTermination()


def partition(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Export Silver tables as plain Parquet, partitioned by month."""
    lake = settings.lakehouse(spark, arguments.lake)
    for config in _load_selected_configs(settings, arguments):
        if config.partition_columns or arguments.dataset:
            table = partition_by_month(lake, config, arguments.month or ())
            print(f"{table.location} holds {len(table.months())} months")


def compact(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Compact a table's appended data into a single directory and print its path."""
    table = settings.lakehouse(spark, arguments.lake).table(
        arguments.zone, arguments.table
    )
    table.replace(table.read(), **table.notes())
    print(*table.folders())


def sql(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Run Spark SQL over the stored tables."""
    settings.lakehouse(spark, arguments.lake).register_views()
    is_file = arguments.query.endswith(".sql")
    try:
        result_df = spark.sql(
            Path(arguments.query).read_text(encoding="utf-8")
            if is_file
            else arguments.query
        )
    except (OSError, AnalysisException) as error:
        raise ConfigError(f"Cannot run the query: {summarize_error(error)}") from None
    _save_or_show(result_df, arguments)


def audit(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Report row counts and monetary totals for every shop table."""
    _save_or_show(audit_zones(settings.lakehouse(spark, arguments.lake)), arguments)


def serve(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Load the star schema into the PostgreSQL database configured by environment variables."""
    database = Database.from_environment()
    exported_tables = export_star_to_database(
        settings.lakehouse(spark, arguments.lake), SHOP_STAR, database
    )
    _save_or_show(
        audit_star(
            {table.name: database.read(spark, table) for table in exported_tables}
        ),
        arguments,
    )


def job(spark: SparkSession, settings: Settings, arguments: Namespace) -> None:
    """Run a shop job by name."""
    job_func = discover_jobs()[arguments.name]
    output_params = {"lake_dir", "output_dir"}.intersection(
        signature(job_func).parameters
    )
    if arguments.store_in and not output_params:
        raise ConfigError(
            f"{arguments.name} stores nothing by itself; keep its result with --save"
        )
    _save_or_show(
        job_func(
            spark, arguments.data, **dict.fromkeys(output_params, arguments.store_in)
        ),
        arguments,
    )


def _source_from_args(arguments: Namespace) -> Source:
    return Source(
        arguments.path,
        arguments.format or Path(arguments.path).suffix.lower().lstrip("."),
    )


def _resolve_source_dir(settings: Settings, arguments: Namespace) -> str | None:
    """Return ``--source-dir``, defaulting to the demo directory when the built-in shop config is used."""
    return arguments.source_dir or (None if arguments.config else settings.demo_dir)


def _load_selected_configs(
    settings: Settings, arguments: Namespace
) -> list[DatasetConfig]:
    configs = load_configs(
        arguments.config or SHOP_CONFIG, _resolve_source_dir(settings, arguments)
    )
    return select_datasets(configs, arguments.dataset)


def _save_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.rows, truncate=False)
