"""Sample a corpus to match target token shares across several dimensions, using only built-in functions.

Tokens are summed per cell: a combination of source, language, topic or any other dimension with a target. Iterative
proportional fitting (Deming and Stephan, 1940) then scales the cells to each dimension's targets in turn until
convergence. A cell's scale is the sampling probability of its documents. Cells are never collected to the driver,
since a crawl has millions of sources.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.errors import ConfigError
from cupel.functions import any_of, column, quoted
from cupel.llm.documents import allows_repeated_names, doc_id, text_or_empty
from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize

# Up to this many cells are fitted in a single task, which avoids shuffles in each iteration.
CELLS_PER_TASK = 200_000
# Warn if more than this fraction of the budget is misallocated in any dimension.
_SHARE_DEVIATION_THRESHOLD = 0.02

# Groups cells by one column and adds the group sums of the named expressions to each cell.
_GroupSumsFn = Callable[[DataFrame, str, Mapping[str, Column]], DataFrame]


@dataclass(frozen=True)
class MixTarget:
    """The target distribution over the values of one dimension.

    ``shares`` fixes the share of the listed values. Other values split the remainder in proportion to their token
    counts raised to ``exponent``: 1 preserves their proportions and 0 makes them uniform. If a listed value is absent
    from the data, or there are no other values, all shares are normalised to sum to 1.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            self.exponent < 0
            or min(self.shares.values(), default=0) < 0
            or math.fsum(self.shares.values()) > 1 + 1e-9
        ):
            raise ConfigError(
                "A target's shares and exponent cannot be negative, nor its shares add up to over 1"
            )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a cheap proxy for token count. Null text counts as 0."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def classify_topic_by_markers(
    text: Column, markers: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a marker in the text, or ``default``. Intended for corpora without topic labels."""
    matches = (
        when(any_of(text.contains(marker) for marker in topic_markers), topic)
        for topic, topic_markers in markers.items()
    )
    return coalesce(*matches, lit(default))


@allows_repeated_names
def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, MixTarget],
    *,
    tokens: Column,
    budget: float = 0.5,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to each document.

    ``targets`` maps column names to their :class:`MixTarget`. ``budget`` is the expected fraction of all ``tokens``
    in the sample. Fitting stops once an iteration reallocates at most the fraction ``tolerance`` of that budget.
    Documents are never upsampled, so a value with too few tokens is included in full, and unmet targets emit a warning.

    All rows are returned. Null is a distinct value in each dimension. Null, negative and non-finite token counts are
    treated as 0; such documents get their cell's probability, and a cell with no tokens is scaled like any other.
    Sampling hashes ``seed`` and the id (or the text if the id is null), so it is deterministic across reruns, retries
    and duplicate rows.
    """
    if not targets or not 0 < budget <= 1 or tolerance <= 0:
        raise ConfigError(
            "A mix needs a target, a budget above 0 and up to 1, and a positive tolerance"
        )
    dimensions = {
        f"dimension_{index}": target for index, target in enumerate(targets.values())
    }
    keyed_docs = docs.select(
        struct("*").alias("row"),
        *(
            _null_safe_join_key(column(name)).alias(dimension)
            for name, dimension in zip(targets, dimensions, strict=True)
        ),
        tokens.cast("double").alias("tokens"),
        xxhash64(lit(seed), doc_id(), when(isnull("doc_id"), text_or_empty())).alias(
            "draw"
        ),
    )
    valid_tokens = when(
        col("tokens").between(0, sys.float_info.max), col("tokens")
    ).otherwise(0.0)
    cells = materialize(
        keyed_docs.groupBy(*dimensions).agg(F.sum(valid_tokens).alias("tokens"))
    )
    with_sums = (
        _with_sums_single_partition
        if cells.count() <= CELLS_PER_TASK
        else partial(_with_sums_by_join, cell=list(dimensions))
    )
    for dimension, target in dimensions.items():
        cells = _with_target_tokens(cells, dimension, target, budget, with_sums)
    fitted_cells = _rake(cells, list(dimensions), budget, tolerance, with_sums)

    calibrated = lookup_join(
        keyed_docs,
        fitted_cells.select(*dimensions, "probability"),
        list(dimensions),
        spread_by=["draw"],
    )
    is_sampled = shiftrightunsigned("draw", 11) / 2.0**53 < col("probability")
    input_columns = quoted(docs.drop("probability", "sampled").columns)
    return calibrated.select(
        *(f"row.{name}" for name in input_columns),
        "probability",
        is_sampled.alias("sampled"),
    )


def _null_safe_join_key(value: Column) -> Column:
    """Build a non-null join key: the value prefixed with ``=``, or an empty string for null."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _with_sums_single_partition(
    cells: DataFrame, by: str, values: Mapping[str, Column]
) -> DataFrame:
    sums = {
        name: F.sum(value).over(Window.partitionBy(by))
        for name, value in values.items()
    }
    return cells.coalesce(1).withColumns(sums)


def _with_sums_by_join(
    cells: DataFrame, by: str, values: Mapping[str, Column], cell: Sequence[str]
) -> DataFrame:
    sums = materialize(
        cells.groupBy(by).agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
    )
    return materialize(lookup_join(cells, sums, [by], spread_by=cell))


def _with_target_tokens(
    cells: DataFrame,
    dimension: str,
    target: MixTarget,
    budget: float,
    with_sums: _GroupSumsFn,
) -> DataFrame:
    """Add ``wanted_<dimension>``: each value's target token count, prorated across its cells by their tokens."""
    share_cases = (
        when(col(dimension) == _null_safe_join_key(lit(value)), share)
        for value, share in target.shares.items()
    )
    share = coalesce(*share_cases, lit(None).cast("double"))
    cell_fraction = try_divide("tokens", "of_value")
    fixed_share = cell_fraction * share
    free_weight = when(
        share.isNull(), cell_fraction * F.pow("of_value", target.exponent)
    )
    value_totals = with_sums(cells, dimension, {"of_value": col("tokens")}).withColumn(
        "corpus", lit(0)
    )
    totals = with_sums(
        value_totals,
        "corpus",
        {
            "all_tokens": col("tokens"),
            "all_fixed": fixed_share,
            "all_free": free_weight,
        },
    )

    remainder = when(
        col("all_free") > 0, max(0.0, 1 - math.fsum(target.shares.values()))
    ).otherwise(0.0)
    target_share = try_divide(
        coalesce(fixed_share, remainder * try_divide(free_weight, "all_free")),
        zeroifnull("all_fixed") + remainder,
    )
    target_tokens = budget * col("all_tokens") * zeroifnull(target_share)
    return totals.select(*cells.columns, target_tokens.alias(f"wanted_{dimension}"))


def _rake(
    cells: DataFrame,
    dimensions: Sequence[str],
    budget: float,
    tolerance: float,
    with_sums: _GroupSumsFn,
) -> DataFrame:
    """Add ``probability`` using iterative proportional fitting (raking).

    A cell's ``scale`` may exceed 1 while its probability is capped, so that other cells make up the shortfall.
    """
    probability = least("scale", lit(1.0))
    expected_tokens = col("tokens") * probability
    token_budget = budget * F.sum("tokens")
    cells = cells.withColumns({"scale": lit(budget), "probability": lit(budget)})
    while True:
        scaled_cells, observation = cells, Observation()
        for dimension in dimensions:
            factor = coalesce(try_divide("goal", "now"), lit(1.0))
            scaled_cells = (
                with_sums(
                    scaled_cells,
                    dimension,
                    {"goal": col(f"wanted_{dimension}"), "now": expected_tokens},
                )
                .withColumns(
                    {
                        f"miss_{dimension}": F.abs(factor - 1) * expected_tokens,
                        "scale": col("scale") * factor,
                    }
                )
                .drop("goal", "now")
            )
        total_change = F.sum(
            F.abs(expected_tokens - col("tokens") * col("probability"))
        )
        max_deviation = array_max(
            array(*(F.sum(f"miss_{dimension}") for dimension in dimensions))
        )
        metrics = (
            zeroifnull(try_divide(tokens, token_budget))
            for tokens in (total_change, max_deviation)
        )
        observed_cells = scaled_cells.observe(
            observation,
            *(metric.alias(name) for metric, name in zip(metrics, ("moved", "missed"))),
        )
        cells = materialize(
            observed_cells.withColumn("probability", probability).select(cells.columns)
        )
        if observation.get["moved"] <= tolerance:
            break
    if (final_deviation := observation.get["missed"]) > _SHARE_DEVIATION_THRESHOLD:
        warnings.warn(
            f"The corpus cannot meet these targets: {final_deviation:.0%} of the budget is misplaced",
            stacklevel=4,
        )
    return cells
