import pytest

from cupel import ConfigError, load_configs
from cupel.config import select_datasets
from cupel.shop.model import DATASETS, SHOP_CONFIG, SOURCE_COLUMNS
from tests.support import dataset

DEFINITION = {
    "source": {"path": "in/sales.csv", "format": "CSV"},
    "primary_key": ["sale_id"],
    "required_columns": ["sale_id"],
    "quality_rules": None,
}
RULE = {"name": "positive", "column": "amount", "operator": "greater_than", "value": 0}


def test_registry_flat_and_nested_layouts_are_equivalent():
    registry = load_configs(
        {"datasets": {"sales": {**DEFINITION, "output": {"table_name": "t"}}}}
    )
    flat = load_configs(
        {"dataset_name": "sales", **DEFINITION, "output": {"table_name": "t"}}
    )
    nested = load_configs(
        {"dataset": {"name": "sales"}, **DEFINITION, "output": {"table": "t"}}
    )
    assert registry == flat == nested
    assert (
        flat["sales"].source.format,
        flat["sales"].quality_rules,
        flat["sales"].table_name,
    ) == ("csv", (), "t")


@pytest.mark.parametrize(
    ("path", "resolved"),
    [
        ("a.csv", "/landing/a.csv"),
        ("/other/a.csv", "/other/a.csv"),
        ("hdfs://host/a.csv", "hdfs://host/a.csv"),
    ],
)
def test_only_relative_paths_resolve_against_source_dir(path, resolved):
    config = {
        "dataset_name": "a",
        "source": {"path": path, "format": "csv"},
        "required_columns": [],
    }
    assert load_configs(config, "/landing")["a"].source.path == resolved


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        ({"source": None}, "source is missing path, format"),
        ({"source": "a.csv"}, "source must be a mapping"),
        (
            {"source": {"path": "a", "format": "xml"}},
            "unsupported format 'xml'; choose from csv, json, parquet",
        ),
        ({"quality_rules": [{"name": "half"}]}, "missing column, operator, value"),
        (
            {"quality_rules": [{**RULE, "operator": "equals"}]},
            "unsupported operator 'equals'",
        ),
        ({"quality_rules": [{**RULE, "name": "a;b"}]}, "separates failure labels"),
        ({"incremental": {"enabled": True}}, "needs a primary key"),
        ({"incremental": {"skip_older": True}}, "skip_older needs"),
        ({"deduplication": {"keep": "latest"}}, "needs a timestamp_column"),
        ({"deduplication": {"scope": "some"}}, "unsupported deduplication.scope"),
    ],
)
def test_invalid_definition_error_includes_dataset_name(fields, message):
    with pytest.raises(ConfigError, match=f"Dataset 'things'.*{message}"):
        dataset(**fields)


@pytest.mark.parametrize(
    "config",
    [
        {},
        {"datasets": {}},
        {"dataset_name": "sales", "source": DEFINITION["source"]},
        {"dataset_name": "../escape", **DEFINITION},
    ],
)
def test_rejects_invalid_config(config):
    with pytest.raises(ConfigError):
        load_configs(config)


@pytest.mark.parametrize("text", [None, "", "- a list", "a: [unclosed"])
def test_rejects_missing_or_malformed_config_file(tmp_path, text):
    config_path = tmp_path / "config.yaml"
    if text is not None:
        config_path.write_text(text)
    with pytest.raises(ConfigError, match="config.yaml"):
        load_configs(config_path)


def test_select_datasets_preserves_config_order_and_rejects_unknown_names():
    configs = load_configs(SHOP_CONFIG)
    assert [config.name for config in select_datasets(configs, None)] == list(DATASETS)
    assert [
        config.name for config in select_datasets(configs, ["orders", "customers"])
    ] == ["customers", "orders"]
    with pytest.raises(ConfigError, match="Unknown datasets: returns"):
        select_datasets(configs, ["orders", "returns"])


def test_shop_config_references_only_source_columns():
    for name, config in load_configs(SHOP_CONFIG).items():
        assert config.primary_key == SOURCE_COLUMNS[name][:1]
        assert {
            *config.checked_columns,
            *config.type_casts,
            *config.partition_columns,
        } <= set(SOURCE_COLUMNS[name])
