"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import ConfigError
from cupel.session import session_defaults
from cupel.storage.location import Location

# Without this, Spark keeps a finished step's shuffle files on the executors until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_SCOPED_FOLDERS: ContextVar[list[Location]] = ContextVar("short_lived")


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cupel-")
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir).make_temporary_folder(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result also has
    size statistics and supports column pruning.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    path = (folder / "rows").path
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    _SCOPED_FOLDERS.get([]).append(folder)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove_temporary_folder()


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete everything the block materialized in this thread. Use only if it returns no DataFrame."""
    folders: list[Location] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.remove_temporary_folder()
