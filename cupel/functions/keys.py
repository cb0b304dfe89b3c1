"""Hash expressions for surrogate keys and batch checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, sha2, to_json, xxhash64, zeroifnull

from cupel.functions.columns import column, quoted


def surrogate_key(names: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of a business key, which is stable across rebuilds.

    Composite keys are hashed as a JSON array, so that separators or nulls in the data
    cannot cause collisions.
    """
    key_parts = [column(name).cast("string") for name in names]
    return sha2(
        key_parts[0] if len(key_parts) == 1 else to_json(array(*key_parts)), 256
    )


def checksum(names: Sequence[str], *extra: Column) -> Column:
    """Compute an aggregate checksum over the named columns and any ``extra`` expressions.

    ``xxhash64`` skips nulls and does not support maps, so each column is hashed as a null flag and a string.
    """
    row_hash = expr(
        "xxhash64(0"
        + "".join(f", {name} IS NULL, string({name})" for name in quoted(names))
        + ")"
    )
    return zeroifnull(F.sum(xxhash64(row_hash, *extra).cast("decimal(20,0)"))).cast(
        "string"
    )
