"""Generate synthetic demo data sized to match an existing shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit, trim

from cupel.concurrency import map_concurrently
from cupel.config import Source
from cupel.operators.schemas import union_all
from cupel.plans.runner import run
from cupel.shop.audit import audit_demo
from cupel.shop.demo_changes import CHANGING_DATASETS, change_batch
from cupel.shop.demo_data import DemoSpec, write_demo_sources
from cupel.shop.model import PRIMARY_KEYS
from cupel.shop.tables import Shop, open_shop, text_schema
from cupel.sources.files import check_paths_absent, read_source, write_csv
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.scratch import scratch_folder


def generate_demo_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write synthetic source files sized from the shop's customer, product and order row counts."""
    spec = _build_demo_spec(open_shop(spark, data_dir), seed)
    return write_demo_sources(
        spark, spec, output_dir or scratch_folder(spark, "demo").path
    )


def demo_workflow_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Run the demo pipeline twice in the same lakehouse, from source generation to Gold, and audit each run.

    The two rows should differ only in ``run_id`` and show the same revenue for orders, line items and payments.
    """
    lake = Lakehouse(spark, lake_dir)
    spec = _build_demo_spec(open_shop(spark, data_dir), seed)

    def run_and_audit(run_id: str) -> DataFrame:
        run(lake, source_dir=(lake.root / "sources").path, generate=spec, run_id=run_id)
        return audit_demo(lake).select(lit(run_id).alias("run_id"), "*")

    return union_all(map(run_and_audit, ("run-1", "run-2")))


def generate_change_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write a CSV batch of changed and new customers and orders, and count the expected updates and inserts.

    A Bronze run with ``output_dir`` as its source directory merges the batch. If the shop's values contain line
    breaks, that run's config must enable ``multiline``.
    """
    shop = open_shop(spark, data_dir)
    batch_dir = output_dir or scratch_folder(spark, "changes").path
    sources = {
        name: Source(
            f"{batch_dir}/{name}.csv", "csv", text_schema(name), multiline=True
        )
        for name in CHANGING_DATASETS
    }
    check_paths_absent(spark, (source.path for source in sources.values()))

    def write_and_count(dataset: str) -> DataFrame:
        key = PRIMARY_KEYS[dataset]
        source = sources[dataset]
        write_csv(change_batch(shop, dataset, seed=seed), source.path)
        existing_keys = (
            shop.raw(dataset)
            .select(trim(key).alias(key), lit(True).alias("is_taken"))
            .distinct()
        )
        batch_df = read_source(spark, source).join(existing_keys, key, "left")
        return batch_df.agg(
            lit(dataset).alias("dataset"),
            count("*").alias("batch_rows"),
            count("is_taken").alias("updated_rows"),
            count_if(isnull("is_taken")).alias("inserted_rows"),
        )

    return union_all(map_concurrently(spark, write_and_count, CHANGING_DATASETS))


def _build_demo_spec(shop: Shop, seed: int) -> DemoSpec:
    row_counts = map_concurrently(
        shop.spark,
        lambda name: shop.raw(name).count(),
        ("customers", "products", "orders"),
    )
    return DemoSpec(*row_counts, seed)
