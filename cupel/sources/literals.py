"""Build small DataFrames from literals, such as one summary row per dataset."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from cupel.functions import constant, quote


def literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a DataFrame from rows of numbers and strings. ``columns`` maps each column name to its type.

    Unlike ``createDataFrame``, this starts no Python workers and lets the optimizer see that the table is small.
    """
    fields = ", ".join(
        f"{quote(name)}: {data_type}" for name, data_type in columns.items()
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(constant(records, f"array<struct<{fields}>>"))
    )
