"""K-means segmentation initialised from equal-sized buckets, so the result is never worse than that baseline.

MLlib's k-means uses random initialisation and cannot guarantee this. Each iteration here is one aggregation
over a materialized table and collects only a few statistics per pair of segments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    get,
    lit,
    max_by,
    stddev_pop,
    struct,
    when,
)

from cupel.functions import SortKey, quoted
from cupel.operators.ordering import with_global_row_number
from cupel.sources.literals import literal_table

_ZERO_DISTANCE_TOLERANCE = 1e-18

Point = list[float]


@dataclass(frozen=True)
class Feature:
    """A feature expression ``value``, with the ``mean`` and standard ``deviation`` (0 if constant) used to scale it."""

    name: str
    value: Column
    mean: float
    deviation: float

    def standardised(self) -> Column:
        return (self.value - self.mean) / self.deviation if self.deviation else lit(0.0)


@dataclass(frozen=True)
class Segmentation:
    """K-means model that assigns each row the 0-based index of its nearest centroid in ``centres``."""

    features: Sequence[Feature]
    centres: list[Point]

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's segment as ``output_col``."""
        distances_df = _with_feature_vector(df, self.features).withColumn(
            "_distances", _distances(self.centres)
        )
        return distances_df.select(
            *quoted(df.columns), _nearest_centroid_index("_distances").alias(output_col)
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as one row per segment and feature."""
        schema = {
            "segment": "int",
            "feature": "string",
            "mean": "double",
            "deviation": "double",
            "centre": "double",
        }
        rows = [
            (segment, feature.name, feature.mean, feature.deviation, coordinate)
            for segment, centroid in enumerate(self.centres)
            for feature, coordinate in zip(self.features, centroid, strict=True)
        ]
        return literal_table(spark, schema, rows)


def fit_segmentation(
    df: DataFrame,
    feature_exprs: Mapping[str, Column],
    num_segments: int,
    bands: Sequence[SortKey],
    tolerance: float = 0.03,
) -> Segmentation:
    """Fit k-means on the named features of a materialized ``df``, starting from equal buckets ordered by ``bands``.

    Training stops once at most a ``tolerance`` fraction of rows are closer to another segment's centroid than to
    their own, and no empty segment can be filled. Every earlier iteration reduces the sum of squared distances,
    so convergence is guaranteed.
    """
    row_count, features = _fit_feature_scaling(df, feature_exprs)
    model = Segmentation(features, [[0.0] * len(features)] * num_segments)
    if row_count == 0:
        return model

    points_df = _with_feature_vector(
        with_global_row_number(df, bands, "_position"), features
    )
    initial_stats = _collect_segment_stats(
        points_df.withColumn("previous", _ntile_bucket(row_count, num_segments)),
        model.centres,
    )
    centroids = _compute_centroids(initial_stats, model.centres, by="previous")
    assigned_df = points_df.withColumn("previous", lit(-1))
    while True:
        stats = _collect_segment_stats(assigned_df, centroids)
        num_reassigned = sum(row.size for row in stats if row.previous != row.segment)
        outlier = max(stats, key=lambda row: row.distance)
        can_split = outlier.distance > _ZERO_DISTANCE_TOLERANCE
        all_segments_used = len({row.previous for row in stats}) == num_segments
        if num_reassigned <= tolerance * row_count and (
            all_segments_used or not (can_split or num_reassigned)
        ):
            return model
        model = Segmentation(features, centroids)
        assigned_df = points_df.withColumn("_before", _distances(centroids)).withColumn(
            "previous", _nearest_centroid_index("_before")
        )
        centroids = _compute_centroids(stats, centroids, by="segment")
        if can_split and (
            empty_segments := set(range(num_segments)) - {row.segment for row in stats}
        ):
            centroids[min(empty_segments)] = outlier.farthest


def _fit_feature_scaling(
    df: DataFrame, feature_exprs: Mapping[str, Column]
) -> tuple[int, list[Feature]]:
    def mean_and_stddev(value: Column) -> Column:
        return struct(
            avg(value),
            when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0),
        )

    row_count, *feature_stats = df.agg(
        count("*"), *map(mean_and_stddev, feature_exprs.values())
    ).first()
    return row_count, [
        Feature(name, value, mean or 0.0, stddev)
        for (name, value), (mean, stddev) in zip(
            feature_exprs.items(), feature_stats, strict=True
        )
    ]


def _with_feature_vector(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    return df.withColumn(
        "_point", array(*(feature.standardised() for feature in features))
    )


def _ntile_bucket(row_count: int, num_buckets: int) -> Column:
    """Return the 0-based bucket for ``_position``. As with ``ntile``, remainder rows go to the first buckets."""
    upper_bounds = [
        bucket * (row_count // num_buckets) + min(bucket, row_count % num_buckets)
        for bucket in range(1, num_buckets)
    ]
    return expr(
        " + ".join(["0", *(f"int(_position > {bound})" for bound in upper_bounds)])
    )


def _distances(centroids: list[Point]) -> Column:
    """Return the squared Euclidean distance from ``_point`` to each centroid."""

    def squared_distance(centroid: Point) -> Column:
        deltas = (
            f"(_point[{axis}] - double('{coordinate}'))"
            for axis, coordinate in enumerate(centroid)
        )
        return expr(" + ".join(f"{delta} * {delta}" for delta in deltas))

    return array(*map(squared_distance, centroids))


def _nearest_centroid_index(distances_col: str) -> Column:
    return array_position(distances_col, array_min(distances_col)).cast("int") - 1


def _collect_segment_stats(points_df: DataFrame, centroids: list[Point]) -> list[Row]:
    """Collect the point count, vector sum and point farthest from its centroid, per ``previous`` and new segment."""
    coordinates = [get("_point", axis) for axis in range(len(centroids[0]))]
    distance = array_min("_distances")
    return (
        points_df.withColumn("_distances", _distances(centroids))
        .groupBy("previous", _nearest_centroid_index("_distances").alias("segment"))
        .agg(
            count("*").alias("size"),
            array(*map(F.sum, coordinates)).alias("total"),
            F.max(distance).alias("distance"),
            array(*(max_by(coordinate, distance) for coordinate in coordinates)).alias(
                "farthest"
            ),
        )
        .collect()
    )


def _compute_centroids(
    stats: Sequence[Row], centroids: list[Point], by: str
) -> list[Point]:
    """Compute the mean point of each segment. Empty segments keep their current centroid."""
    new_centroids = list(centroids)
    for segment in {row[by] for row in stats}:
        segment_stats = [row for row in stats if row[by] == segment]
        size = sum(row.size for row in segment_stats)
        new_centroids[segment] = [
            sum(axis) / size
            for axis in zip(*(row.total for row in segment_stats), strict=True)
        ]
    return new_centroids
