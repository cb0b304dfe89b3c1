"""Config-driven Bronze, Silver and Gold tables on plain PySpark."""

from cupel.config import DatasetConfig, load_configs
from cupel.errors import (
    ConfigError,
    CupelError,
    MissingDataError,
    RetriesExhaustedError,
)
from cupel.plans.runner import RunResult, run
from cupel.storage.lakehouse import Lakehouse

__all__ = [
    "ConfigError",
    "CupelError",
    "DatasetConfig",
    "Lakehouse",
    "MissingDataError",
    "RetriesExhaustedError",
    "RunResult",
    "load_configs",
    "run",
]
