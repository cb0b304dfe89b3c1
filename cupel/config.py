"""Dataset configs: each dataset's source and its cleaning, validation and load settings.

A config file is YAML in one of three layouts: a registry under ``datasets``, one flat definition
with ``dataset_name``, or one definition with ``dataset: {name: ...}``. All fields are documented
in ``docs/configuration.md``.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

import yaml

from cupel.errors import ConfigError

FORMATS = ("csv", "json", "parquet")

# Maps each rule operator to the comparison that detects a violation.
VIOLATION_OPERATORS = {
    "greater_than": operator.le,
    "greater_than_or_equal": operator.lt,
}

_FOLDER_NAME_PATTERN = re.compile(r"[^\W_][\w .()-]*")
_ABSOLUTE_PATH_PATTERN = re.compile(r"/|[A-Za-z][\w+.-]*:")


@dataclass(frozen=True)
class Source:
    """A file source. CSV and JSON values are read as strings unless a schema is declared or inferred."""

    path: str
    format: str
    schema: str | None = None
    infer_schema: bool = False
    multiline: bool | None = None
    deliveries: bool = False
    options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_choice("format", self.format, FORMATS)


@dataclass(frozen=True)
class QualityRule:
    """A lower-bound check on one column. Null values always pass."""

    name: str
    column: str
    operator: str
    value: Any

    def __post_init__(self) -> None:
        validate_choice("operator", self.operator, VIOLATION_OPERATORS)
        if ";" in self.name:
            raise ConfigError(
                f"rule name '{self.name}' holds ';', which separates failure labels"
            )


@dataclass(frozen=True)
class Deduplication:
    """Settings that determine which duplicate row to keep.

    ``keep`` is ``first`` (by arrival order) or ``latest`` (by the timestamp column). Ties are resolved by the
    ``tie_break`` columns in ascending order. The ``valid_only`` scope excludes rows that fail another check.
    """

    columns: tuple[str, ...] = ()
    keep: str = "first"
    scope: str = "all"
    tie_break: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_choice("deduplication.keep", self.keep, ("first", "latest"))
        validate_choice("deduplication.scope", self.scope, ("all", "valid_only"))


@dataclass(frozen=True)
class Incremental:
    """Settings for upserting batches by key instead of overwriting the table, with a watermark on ``column``.

    ``revalidate`` controls whether Silver revalidates ``all`` rows after a merge or only the ``touched`` keys.
    """

    enabled: bool = False
    column: str | None = None
    skip_older: bool = False
    revalidate: str = "all"

    def __post_init__(self) -> None:
        validate_choice("incremental.revalidate", self.revalidate, ("all", "touched"))


@dataclass(frozen=True)
class DatasetConfig:
    """Configuration for one dataset, shared by all pipeline stages."""

    name: str
    source: Source
    primary_key: tuple[str, ...] = ()
    required_columns: tuple[str, ...] = ()
    type_casts: Mapping[str, str] = field(default_factory=dict)
    strict_casts: bool = False
    time_formats: Mapping[str, str] = field(default_factory=dict)
    lowercase_columns: tuple[str, ...] = ()
    quality_rules: tuple[QualityRule, ...] = ()
    timestamp_column: str | None = None
    sequence_columns: tuple[str, ...] = ()
    partition_columns: tuple[str, ...] = ()
    deduplication: Deduplication = field(default_factory=Deduplication)
    incremental: Incremental = field(default_factory=Incremental)
    table_name: str | None = None

    def __post_init__(self) -> None:
        if not _FOLDER_NAME_PATTERN.fullmatch(self.name):
            raise ConfigError("its name cannot serve as a folder name")
        if self.incremental.enabled and not self.primary_key:
            raise ConfigError("incremental loading needs a primary key")
        if self.incremental.skip_older and not (
            self.incremental.enabled and self.incremental.column
        ):
            raise ConfigError("skip_older needs incremental loading with a column")
        if self.deduplication.keep == "latest" and not self.timestamp_column:
            raise ConfigError("keeping the latest row needs a timestamp_column")
        if any(
            str(self.type_casts.get(name)).lower() not in ("timestamp", "date")
            for name in self.time_formats
        ):
            raise ConfigError(
                "a column with a time format must be cast to timestamp or date"
            )
        if self.incremental.revalidate == "touched" and (
            self.dedupes_values or not self.incremental.enabled
        ):
            raise ConfigError(
                "revalidating only touched keys needs incremental loading and deduplication by key"
            )

    @property
    def dedupes_values(self) -> bool:
        """Whether rows with different primary keys can match on the deduplication columns."""
        dedup_columns = set(self.deduplication.columns)
        key_columns = set(self.primary_key)
        return bool(dedup_columns) and not (
            key_columns and key_columns <= dedup_columns
        )

    @property
    def checked_columns(self) -> list[str]:
        """The columns used in validation."""
        rule_columns = (rule.column for rule in self.quality_rules)
        return list(
            dict.fromkeys(
                [
                    *self.primary_key,
                    *self.required_columns,
                    *self.deduplication.columns,
                    *rule_columns,
                ]
            )
        )

    def check_columns(self, available: Iterable[str], required: Iterable[str]) -> None:
        """Raise ``ConfigError`` if any required column is missing."""
        if missing := sorted(set(required) - set(available)):
            raise ConfigError(
                f"Dataset '{self.name}' lacks configured columns: {', '.join(missing)}"
            )


def validate_choice(setting: str, value: object, choices: Iterable[str]) -> None:
    """Raise ``ConfigError`` listing the valid choices if ``value`` is not one of them."""
    if value not in choices:
        raise ConfigError(
            f"unsupported {setting} '{value}'; choose from {', '.join(choices)}"
        )


def as_mapping(value: Any, label: str) -> Mapping[str, Any]:
    """Validate that a YAML section is a mapping and return it. A missing or null section is treated as empty."""
    if value is not None and not isinstance(value, Mapping):
        raise ConfigError(f"{label} must be a mapping")
    return value or {}


def read_yaml(path: str | Path) -> dict[str, Any]:
    """Read a YAML file that contains a top-level mapping."""
    try:
        document = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise ConfigError(f"Cannot read config {path}: {error}") from error
    if not isinstance(document, dict):
        raise ConfigError(f"Config {path} must hold a mapping")
    return document


def load_configs(
    config: str | Path | Mapping[str, Any], source_dir: str | None = None
) -> dict[str, DatasetConfig]:
    """Parse a YAML file or mapping into configs keyed by name. Relative source paths resolve against ``source_dir``."""
    document = config if isinstance(config, Mapping) else read_yaml(config)
    match document:
        case {"datasets": {**registry}} if registry:
            definitions = registry
        case {"dataset_name": str(name)} | {"dataset": {"name": str(name)}}:
            definitions = {name: document}
        case _:
            raise ConfigError(
                "A config needs a non-empty 'datasets', a 'dataset_name' or a 'dataset.name'"
            )

    configs = {}
    for name, definition in definitions.items():
        try:
            configs[str(name)] = _parse_dataset(
                str(name), as_mapping(definition, "a dataset"), source_dir
            )
        except ConfigError as error:
            raise ConfigError(f"Dataset '{name}': {error}") from None
    return configs


def select_datasets(
    configs: Mapping[str, DatasetConfig], names: Sequence[str] | None
) -> list[DatasetConfig]:
    """Return the configs for ``names``, or all configs if no names are given."""
    if unknown := [name for name in names or () if name not in configs]:
        raise ConfigError(
            f"Unknown datasets: {', '.join(unknown)}. The config has {', '.join(configs)}"
        )
    return [config for name, config in configs.items() if not names or name in names]


def _parse_dataset(
    name: str, definition: Mapping[str, Any], source_dir: str | None
) -> DatasetConfig:
    def get_section(key: str) -> Mapping[str, Any]:
        return as_mapping(definition.get(key), key)

    if "required_columns" not in definition:
        raise ConfigError("required_columns is missing; an empty list requires nothing")
    dedup = get_section("deduplication")
    incremental = get_section("incremental")
    output = get_section("output")
    return DatasetConfig(
        name=name,
        source=_parse_source(get_section("source"), source_dir),
        primary_key=_parse_names(definition.get("primary_key")),
        required_columns=_parse_names(definition["required_columns"]),
        type_casts=dict(get_section("type_casts")),
        strict_casts=bool(definition.get("strict_casts")),
        time_formats=dict(get_section("time_formats")),
        lowercase_columns=_parse_names(
            get_section("normalization").get("lowercase_columns")
        ),
        quality_rules=tuple(map(_parse_rule, definition.get("quality_rules") or ())),
        timestamp_column=definition.get("timestamp_column"),
        sequence_columns=_parse_names(definition.get("sequence_columns")),
        partition_columns=_parse_names(definition.get("partition_columns")),
        deduplication=Deduplication(
            columns=_parse_names(dedup.get("columns")),
            keep=dedup.get("keep", "first"),
            scope=dedup.get("scope", "all"),
            tie_break=_parse_names(dedup.get("tie_break")),
        ),
        incremental=Incremental(
            enabled=bool(incremental.get("enabled")),
            column=incremental.get("column"),
            skip_older=bool(incremental.get("skip_older")),
            revalidate=incremental.get("revalidate", "all"),
        ),
        table_name=output.get("table_name") or output.get("table"),
    )


def _parse_source(source: Mapping[str, Any], source_dir: str | None) -> Source:
    path, file_format = map(
        str, _get_required_values(source, "source", "path", "format")
    )
    if source_dir and not _ABSOLUTE_PATH_PATTERN.match(path):
        path = f"{source_dir}/{path}"
    return Source(
        path=path,
        format=file_format.lower(),
        schema=source.get("schema"),
        infer_schema=bool(source.get("infer_schema")),
        multiline=source.get("multiline"),
        deliveries=bool(source.get("deliveries")),
        options=dict(as_mapping(source.get("options"), "source.options")),
    )


def _parse_rule(rule: Any) -> QualityRule:
    label = "a quality rule"
    name, column, operator, value = _get_required_values(
        as_mapping(rule, label), label, "name", "column", "operator", "value"
    )
    return QualityRule(str(name), str(column), str(operator), value)


def _get_required_values(
    section: Mapping[str, Any], label: str, *keys: str
) -> list[Any]:
    if missing := [key for key in keys if section.get(key) is None]:
        raise ConfigError(f"{label} is missing {', '.join(missing)}")
    return [section[key] for key in keys]


def _parse_names(value: Any) -> tuple[str, ...]:
    return (value,) if isinstance(value, str) else tuple(map(str, value or ()))
