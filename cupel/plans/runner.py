"""Pipeline entry point: run stages, log every attempt, retry failures and resume incomplete runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from cupel.config import DatasetConfig, validate_choice, load_configs, select_datasets
from cupel.errors import ConfigError, CupelError, RetriesExhaustedError
from cupel.plans.bronze import run_bronze
from cupel.plans.gold import run_gold
from cupel.plans.silver import run_silver
from cupel.shop.demo_data import DemoSpec, write_demo_sources
from cupel.shop.model import SHOP_CONFIG, SHOP_STAR
from cupel.storage.lakehouse import Lakehouse
from cupel.storage.run_log import (
    FAILED,
    MAX_RETRIES,
    STAGES,
    SUCCESS,
    Attempt,
    RunLog,
    new_run_id,
)

logger = logging.getLogger(__name__)

MODES = ("demo", "user")
ALL_STAGES = "all"

# A YAML file path, a config mapping, or a list of parsed configs.
ConfigInput = str | Path | Mapping[str, Any] | list[DatasetConfig]


@dataclass(frozen=True)
class RunResult:
    """The run ID and the report of each stage executed in this call."""

    run_id: str
    reports: Mapping[str, DataFrame]


def run(
    lake: Lakehouse,
    stage: str = ALL_STAGES,
    *,
    mode: str = "demo",
    config: ConfigInput | None = None,
    source_dir: str | None = None,
    generate: DemoSpec | None = None,
    datasets: Sequence[str] | None = None,
    run_id: str | None = None,
    retries: int = MAX_RETRIES,
    retry_delay_seconds: float = 0,
) -> RunResult:
    """Run one stage, or all stages in order, for the selected ``datasets``.

    Demo mode uses the built-in web shop datasets and star schema. User mode requires a ``config`` and
    ends at Silver. A failed stage is retried up to ``retries`` times before the run is aborted; config
    errors and missing inputs are not retried. Rerunning all stages with the same ``run_id`` skips those
    logged as completed. With ``generate``, an initial task replaces the demo sources in ``source_dir``;
    it is logged and retried like a stage.
    """
    validate_choice("stage", stage, (*STAGES, ALL_STAGES))
    validate_choice("mode", mode, MODES)
    run_id = run_id or new_run_id()
    stages = (
        [stage]
        if stage != ALL_STAGES
        else [name for name in STAGES if mode == "demo" or name != "gold"]
    )
    stages = ["generate", *stages] if generate else stages
    try:
        if generate and (mode != "demo" or not source_dir):
            raise ConfigError("Generating sources needs demo mode and a source folder")
        configs = _resolve_configs(stage, mode, config, source_dir, datasets)
    except ConfigError:
        with lake.runs.attempt(run_id, stages[0], datasets or ()):
            raise

    dataset_names = [dataset.name for dataset in configs]
    tasks = {
        "generate": lambda: write_demo_sources(
            lake.spark, generate, source_dir, replace_earlier=True
        ),
        "bronze": lambda: run_bronze(lake, configs, run_id),
        "silver": lambda: run_silver(lake, configs, run_id),
        "gold": lambda: run_gold(lake, SHOP_STAR, run_id),
    }
    reports = {
        name: _run_with_retries(
            lake.runs,
            run_id,
            name,
            dataset_names,
            tasks[name],
            retries,
            retry_delay_seconds,
        )
        for name in _get_remaining_stages(
            stages, lake.runs.attempts(run_id), dataset_names
        )
    }
    return RunResult(run_id, reports)


def _resolve_configs(
    stage: str,
    mode: str,
    config: ConfigInput | None,
    source_dir: str | None,
    datasets: Sequence[str] | None,
) -> list[DatasetConfig]:
    if mode == "user" and stage == "gold":
        raise ConfigError(
            "Only demo mode has a star schema; a user's datasets end at Silver"
        )
    if mode == "user" and config is None:
        raise ConfigError("User mode needs a dataset config")
    if isinstance(config, list):
        return select_datasets({dataset.name: dataset for dataset in config}, datasets)
    return select_datasets(
        load_configs(SHOP_CONFIG if config is None else config, source_dir), datasets
    )


def _get_remaining_stages(
    stages: Sequence[str], attempts: Sequence[Attempt], datasets: Sequence[str]
) -> Sequence[str]:
    """Return the stages left to run. Reusing the ID of a completed run restarts from the first stage."""
    completed_count = 0
    for attempt in attempts:
        if (
            attempt.stage in stages[: completed_count + 1]
            and attempt.datasets == datasets
        ):
            completed_count = (
                stages.index(attempt.stage) + (attempt.status == SUCCESS)
            ) % len(stages)
    return stages[completed_count:]


def _run_with_retries(
    run_log: RunLog,
    run_id: str,
    stage: str,
    datasets: Sequence[str],
    task: Callable[[], DataFrame],
    retries: int,
    delay_seconds: float,
) -> DataFrame:
    """Run a stage with retries. Previously logged failures count too, so restarts cannot bypass the retry limit."""
    failures = takewhile(
        lambda prev: (prev.stage, prev.status) == (stage, FAILED),
        reversed(run_log.attempts(run_id)),
    )
    failure_count = len(list(failures))
    if failure_count > MAX_RETRIES:
        raise RetriesExhaustedError(
            f"Stage {stage} of run {run_id} failed {failure_count} times; start a new run"
        )
    retries_left = min(retries, MAX_RETRIES - failure_count)
    while True:
        try:
            with run_log.attempt(run_id, stage, datasets):
                return task()
        except Exception as error:
            if retries_left <= 0 or isinstance(error, CupelError):
                raise
            logger.warning(
                "Stage %s of run %s failed and is tried again: %s", stage, run_id, error
            )
            retries_left -= 1
            time.sleep(delay_seconds)
