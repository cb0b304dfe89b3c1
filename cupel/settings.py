"""Per-installation settings: zone paths, logging and demo data size."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from cupel.config import as_mapping, validate_choice, read_yaml
from cupel.errors import ConfigError
from cupel.shop.demo_data import DemoSpec
from cupel.storage.lakehouse import ZONES, Lakehouse

LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")

# Maps the keys under demo_data in a settings file to DemoSpec fields.
_DEMO_KEYS = {
    "default_customers": "customers",
    "default_products": "products",
    "default_orders": "orders",
    "seed": "seed",
}


@dataclass(frozen=True)
class Settings:
    """CLI defaults. Explicit command-line options take precedence."""

    zone_paths: Mapping[str, str] = field(default_factory=dict)
    mode: str = "demo"
    app_name: str = "cupel"
    log_level: str = "INFO"
    demo_dir: str | None = None
    demo: DemoSpec = field(default_factory=DemoSpec)

    def __post_init__(self) -> None:
        validate_choice("logging.level", self.log_level, LOG_LEVELS)

    def lakehouse(self, spark: SparkSession, root: str | None) -> Lakehouse:
        """Return a lakehouse using the configured zone paths. Zones without a path go under ``root``."""
        if not root and (
            missing_zones := [zone for zone in ZONES if zone not in self.zone_paths]
        ):
            raise ConfigError(
                f"Name the lakehouse's root folder, or give paths for: {', '.join(missing_zones)}"
            )
        return Lakehouse(spark, root or self.zone_paths["metadata"], self.zone_paths)


def load_settings(path: str | Path) -> Settings:
    """Read a YAML settings file. Every section is optional, and unknown keys are ignored."""
    document = read_yaml(path)
    paths, pipeline, spark, logging, demo = (
        as_mapping(document.get(name), name)
        for name in ("paths", "pipeline", "spark", "logging", "demo_data")
    )
    return Settings(
        zone_paths={zone: str(paths[zone]) for zone in ZONES if paths.get(zone)},
        mode=pipeline.get("mode", Settings.mode),
        app_name=spark.get("app_name", Settings.app_name),
        log_level=str(logging.get("level", Settings.log_level)).upper(),
        demo_dir=paths.get("demo"),
        demo=DemoSpec(
            **{
                field_name: demo[key]
                for key, field_name in _DEMO_KEYS.items()
                if key in demo
            }
        ),
    )
