"""Tests that revalidating only changed keys produces the same Silver and quarantine tables as a full refresh."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from cupel import ConfigError, run
from cupel.operators.cleaning import clean
from cupel.operators.validation import validate_rows, quality_counts
from cupel.plans import silver
from cupel.plans.silver import read_outcomes
from tests.support import dataset, collect_sorted

REVALIDATE_TOUCHED_CONFIG = {"enabled": True, "revalidate": "touched"}
FIRST_LOAD = "sku,units\nkept,1\nstuck,\nbroken,2\nrepaired,\ntwice,3\ntwice,4\n,5\n"


@pytest.fixture
def stock(tmp_path):
    return dataset(
        source={"path": str(tmp_path / "stock.csv"), "format": "csv"},
        primary_key=["sku"],
        required_columns=["units"],
        type_casts={"units": "int"},
        incremental=REVALIDATE_TOUCHED_CONFIG,
    )


@pytest.fixture
def deliver(lake, stock, tmp_path):
    def load_batch(csv_text):
        (tmp_path / "stock.csv").write_text(csv_text)
        run(lake, "bronze", mode="user", config=[stock])

    load_batch(FIRST_LOAD)
    run(lake, "silver", mode="user", config=[stock], run_id="first")
    return load_batch


def refresh(lake, config):
    """Run the Silver stage, assert that it matches a full validation, and return whether it ran incrementally."""
    with patch.object(silver, "refine", wraps=silver.refine) as refine_spy:
        report_df = run(
            lake, "silver", mode="user", config=[config], run_id="later"
        ).reports["silver"]
    expected_df = validate_rows(
        clean(lake.table("bronze", "things").read(), config), config
    )
    columns = ("arrival_no", "sku", "units", "failed_rule")
    assert collect_sorted(read_outcomes(lake, "things"), *columns) == collect_sorted(
        expected_df, *columns
    )
    assert collect_sorted(report_df.drop("dataset")) == collect_sorted(
        expected_df.agg(*quality_counts())
    )
    return not refine_spy.called


def test_only_changed_keys_are_revalidated_and_moved_between_silver_and_quarantine(
    lake, stock, deliver
):
    deliver("sku,units\nbroken,n/a\nrepaired,6\n,7\n")
    deliver("sku,units\ntwice,8\n twice ,9\nnew,1\n")
    assert refresh(lake, stock)
    run_id_by_sku = dict(
        collect_sorted(
            lake.table("quarantine", "things").read(), "sku", "pipeline_run_id"
        )
    )
    assert run_id_by_sku == {
        "stuck": "first",
        "broken": "later",
        "twice": "later",
        None: "later",
    }
    assert lake.quarantine_history("things").read().filter("sku = 'stuck'").count() == 1


def test_config_change_or_new_column_triggers_full_refresh(lake, stock, deliver):
    lenient_config = replace(stock, required_columns=())
    assert not refresh(lake, lenient_config)
    deliver("sku,units,note\nnew,1,x\n")
    assert not refresh(lake, lenient_config)


def test_incremental_revalidation_requires_deduplication_by_primary_key():
    with pytest.raises(ConfigError, match="deduplication by key"):
        dataset(
            primary_key=["sku"],
            deduplication={"columns": ["units"]},
            incremental=REVALIDATE_TOUCHED_CONFIG,
        )
