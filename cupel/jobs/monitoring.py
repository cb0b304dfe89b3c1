"""Pipeline monitoring reports built from the run log. Duplicate log records are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    struct,
    when,
)

from cupel.functions import asc, desc, utc_month
from cupel.operators.dedupe import top_per_key
from cupel.operators.ordering import (
    KeyWindowSpec,
    exact_percentiles,
    with_window_columns,
)
from cupel.shop.tables import open_shop
from cupel.storage.run_log import FAILED, MAX_RETRIES, STAGES, SUCCESS

MAX_ATTEMPTS_PER_STAGE = 1 + MAX_RETRIES


def run_stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, runs, failures and exact duration percentiles of successful attempts by month and stage."""
    run_log = open_shop(spark, data_dir).run_history().distinct()
    attempts = run_log.withColumn("run_month", utc_month("started_at"))
    group_columns = ["run_month", "stage"]
    failure_count = count_if(col("status") == FAILED)
    counts = attempts.groupBy(group_columns).agg(
        count("*").alias("attempts"),
        count_distinct("run_id").alias("runs"),
        failure_count.alias("failures"),
        (failure_count / count("*")).alias("failure_rate"),
    )
    successful_attempts = attempts.filter(
        (col("status") == SUCCESS) & (F.abs("duration_seconds") < float("inf"))
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return counts.join(
        exact_percentiles(
            successful_attempts, group_columns, "duration_seconds", percentiles
        ),
        group_columns,
        "left",
    )


def run_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's latest status, the stage it would resume from, and whether its retries are exhausted."""
    stages = lit(list(STAGES))
    failure_count = count_if(col("status") == FAILED)
    run_log = (
        open_shop(spark, data_dir)
        .run_history()
        .filter(col("stage").isin(*STAGES))
        .distinct()
    )
    attempts = run_log.withColumn(
        "stage_no", array_position(stages, col("stage")).cast("int")
    )

    counts = attempts.groupBy("run_id").agg(
        count("*").alias("attempts"), failure_count.alias("failures")
    )
    newest_first = desc("started_at", "finished_at", "stage_no", "status")
    run_states = (
        top_per_key(attempts, ["run_id"], newest_first, MAX_ATTEMPTS_PER_STAGE, "age")
        .groupBy("run_id")
        .agg(
            min_by(struct("stage", "stage_no", "status", "finished_at"), "age").alias(
                "last"
            ),
            (
                (failure_count == MAX_ATTEMPTS_PER_STAGE)
                & (F.min("stage_no") == F.max("stage_no"))
            ).alias("retries_exhausted"),
        )
    )
    # stage_no is 1-based and F.get is 0-based, so indexing by stage_no returns the next stage.
    last_stage = col("last.stage")
    next_stage = get(stages, "last.stage_no")
    return counts.join(run_states, "run_id").select(
        *counts.columns,
        last_stage.alias("last_stage"),
        col("last.status").alias("last_status"),
        col("last.finished_at").alias("last_finished_at"),
        when(col("last.status") == SUCCESS, next_stage)
        .otherwise(last_stage)
        .alias("resume_stage"),
        "retries_exhausted",
    )


def stage_outages(
    spark: SparkSession, data_dir: str, min_failures: int = MAX_ATTEMPTS_PER_STAGE
) -> DataFrame:
    """Find outages in which a stage failed at least ``min_failures`` times with no intervening success in any run.

    ``recovered_at`` is the finish time of the next successful attempt, or null if the outage is ongoing.
    """
    run_log = open_shop(spark, data_dir).run_history()
    sort_columns = ["finished_at", "started_at", "run_id", "status", "duration_seconds"]
    has_failed = col("status") == FAILED
    has_succeeded = col("status") == SUCCESS
    attempts = run_log.distinct().withColumn(
        "success", when(has_succeeded, struct(sort_columns))
    )
    # Gaps and islands: attempts with the same preceding success form a failure streak plus the success that ends it.
    streaks = with_window_columns(
        attempts,
        KeyWindowSpec(["stage"], asc(*sort_columns), before={"follows": "success"}),
        run_log,
    )
    outages = streaks.groupBy("stage", "follows").agg(
        F.min(when(has_failed, col("finished_at"))).alias("first_failed_at"),
        F.max("success.finished_at").alias("recovered_at"),
        count_if(has_failed).alias("failures"),
        count_distinct(when(has_failed, col("run_id"))).alias("affected_runs"),
    )
    return outages.filter(col("failures") >= min_failures).drop("follows")
