"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Reference count for each default applied to a session.
_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNTS_LOCK = Lock()


def build_session(
    app_name: str = "cupel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every column more than doubles the time to build a wide plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # ICU case mappings take seconds to load on each executor, and JVM lowercasing also covers all of Unicode.
        .config("spark.sql.icu.caseMappings.enabled", "false")
        # Spark's default INT96 timestamps have no statistics, so timestamp filters could not skip row groups.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Let a task write Silver and quarantine concurrently instead of first sorting rows by output partition.
        .config("spark.sql.maxConcurrentOutputFileWriters", "3")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Under concurrent use, a setting keeps its first value until the last thread using it exits the context.
    """
    with _REF_COUNTS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        acquired_keys = [
            key for key in settings if key in unset_keys or _REF_COUNTS[spark, key]
        ]
        _REF_COUNTS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in acquired_keys:
                _REF_COUNTS[spark, key] -= 1
                if not _REF_COUNTS[spark, key]:
                    del _REF_COUNTS[spark, key]
                    spark.conf.unset(key)
