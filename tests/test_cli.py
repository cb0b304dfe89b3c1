from pathlib import Path

import pytest
import yaml

from cupel import Lakehouse, cli
from cupel.jobs.catalog import discover_jobs
from cupel.storage.lakehouse import ZONES
from tests.support import collect_sorted

# Synthetic sales data with one duplicate row and one missing amount.
SALES = """till,receipt,amount,sold_at
A,1,2.50,2024-01-31T23:00:00
A,1,2.50,2024-01-31T23:00:00
A,2,,2024-02-01T08:00:00
B,1,4,2024-01-31T23:00:00-05:00
"""


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    return lambda line, *extra_args: cli.main(
        [*line.replace("~", str(tmp_path)).split(), *extra_args]
    )


@pytest.mark.parametrize(
    ("what", "shown"),
    [("preview", "[b, 2]"), ("columns", "never_missing"), ("keys", "sku,units")],
)
def test_inspect_works_without_dataset_config(tmp_path, command, capsys, what, shown):
    (tmp_path / "stock.CSV").write_text("sku,units\na,2\nb,2\n")
    assert command(f"inspect {what} ~/stock.CSV") == 0
    assert shown in capsys.readouterr().out


def test_configures_loads_and_partitions_user_file_by_month(
    spark, tmp_path, command, capsys
):
    (tmp_path / "sales.csv").write_text(SALES)
    assert command("configure ~/sales.csv --key till receipt --require amount") == 0
    config = yaml.safe_load(capsys.readouterr().out)
    assert (config["primary_key"], config["required_columns"]) == (
        ["till", "receipt"],
        ["amount"],
    )
    assert config["type_casts"] == {
        "receipt": "int",
        "amount": "decimal(12,2)",
        "sold_at": "timestamp",
    }

    (tmp_path / "sales.yaml").write_text(
        yaml.safe_dump({**config, "partition_columns": ["sold_at"]})
    )
    assert command("run --mode user --config ~/sales.yaml --lake ~/lake") == 0
    for month_args, expected in (
        ("--month 2024-02", [("2024-02", "B")]),
        ("", [("2024-01", "A"), ("2024-02", "B")]),
    ):
        assert (
            command(f"partition --config ~/sales.yaml --lake ~/lake {month_args}") == 0
        )
        assert (
            collect_sorted(
                spark.read.parquet(f"{tmp_path}/lake/silver/sales_by_month"),
                "sold_at_month",
                "till",
            )
            == expected
        )


def test_streams_csv_directory_and_compacts_table(spark, tmp_path, command, capsys):
    config = {
        "dataset_name": "stock",
        "source": {"path": "inbox", "format": "csv"},
        "primary_key": ["sku"],
        "required_columns": [],
        "sequence_columns": ["line"],
    }
    (tmp_path / "stock.yaml").write_text(yaml.safe_dump(config))
    for day, lines in enumerate(['1,a,"say ""hi"""\n', "2,a,again\n3,b,\n"]):
        (tmp_path / "inbox" / str(day)).mkdir(parents=True)
        (tmp_path / "inbox" / str(day) / "stock.csv").write_text(
            "line,sku,note\n" + lines
        )
        assert (
            command(
                "stream validate --config ~/stock.yaml --source-dir ~ --lake ~/lake"
            )
            == 0
        )

    assert command("compact silver stock --lake ~/lake") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1
    lake = Lakehouse(spark, f"{tmp_path}/lake")
    silver_df = lake.table("silver", "stock").read()
    assert collect_sorted(silver_df, "line", "sku", "note") == [
        ("1", "a", 'say "hi"'),
        ("3", "b", None),
    ]
    assert collect_sorted(lake.table("quarantine", "stock").read(), "failed_rule") == [
        ("duplicate_primary_key",)
    ]


def test_settings_control_zone_paths_and_demo_sizes(tmp_path, command, capsys):
    settings = {
        "paths": {name: str(tmp_path / "data" / name) for name in (*ZONES, "demo")},
        "logging": {"level": "warning"},
        "demo_data": {
            "default_customers": 3,
            "default_products": 17,
            "default_orders": 5,
        },
    }
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(settings))
    assert command("generate --settings ~/settings.yaml --orders 4") == 0
    assert (
        command(
            "run --settings ~/settings.yaml --stage bronze --dataset products --dataset payments"
        )
        == 0
    )
    report = capsys.readouterr().out.replace(" ", "")
    assert "|products|merge|17|" in report and "|payments|overwrite|4|" in report
    assert (tmp_path / "data" / "bronze" / "products").is_dir()

    assert command("generate --settings ~/settings.yaml") == 1
    assert "never overwritten" in capsys.readouterr().err


def test_generate_with_replace_is_deterministic_and_preserves_existing_files(
    spark, tmp_path, command
):
    def read_orders():
        return collect_sorted(
            spark.read.csv(f"{tmp_path}/demo/orders.csv", header=True)
        )

    assert command("generate --output-dir ~/demo --orders 7") == 0
    original_orders = read_orders()
    (tmp_path / "demo" / "notes.txt").write_text("mine")
    assert command("generate --output-dir ~/demo --orders 7 --replace") == 0
    assert read_orders() == original_orders
    assert (tmp_path / "demo" / "notes.txt").exists() and len(
        list(tmp_path.glob("demo/_replaced/*/*"))
    ) == 5


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("run --lake ~/lake --mode user", "User mode needs a dataset config"),
        (
            "audit",
            f"Name the lakehouse's root folder, or give paths for: {', '.join(ZONES)}",
        ),
        ("generate", "Give --output-dir, or paths.demo in the settings"),
        (
            "stream upsert --lake ~/lake",
            "A stream loads one dataset; choose it with --dataset",
        ),
        (
            "partition --lake ~/lake --dataset order_items",
            "Dataset 'order_items' has no partition_columns",
        ),
    ],
)
def test_invalid_command_fails_with_single_line_error(command, capsys, line, message):
    assert command(line) == 1
    assert capsys.readouterr().err == f"error: {message}\n"


@pytest.mark.parametrize("query", ["~/absent.sql", "nonsense"])
def test_invalid_query_fails_with_single_line_error(command, capsys, query):
    assert command(f"sql {query} --lake ~/lake") == 1
    (line,) = capsys.readouterr().err.splitlines()
    assert line.startswith("error: Cannot run the query")


def test_every_job_has_docstring_and_docs_entry():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name
        for name, job in discover_jobs().items()
        if not job.__doc__ or f"`{name}`" not in job_docs
    ] == []
