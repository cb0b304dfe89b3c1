"""Find connected components of ids that are linked, directly or transitively, by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations is
logarithmic rather than linear in the path length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from cupel.functions import quoted
from cupel.operators.joins import lookup_join
from cupel.storage.scratch import release_materialized, materialize


def cluster_by_shared_values(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Return one row per node with its ``cluster_id`` (the smallest node in its component) and ``cluster_size``.

    Nodes with the same non-null ``value_col`` are connected. Each gets an edge only to the smallest of them,
    so a value shared by millions of nodes costs one edge per node rather than one per pair.
    """
    node_values_df = materialize(
        df.select(quoted([node_col, value_col])).toDF("high", "value").distinct()
    )
    shared_values_df = (
        node_values_df.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.min("high").alias("low"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    links = lookup_join(
        node_values_df, shared_values_df, ["value"], spread_by=["high"], how="inner"
    ).filter("high != low")
    stars_df = contract_to_stars(links.select("high", "low"))

    sizes_df = stars_df.groupBy("low").agg((count("*") + 1).alias("cluster_size"))
    members_df = (
        node_values_df.select("high")
        .distinct()
        .join(stars_df, "high", "left")
        .withColumn("low", coalesce("low", "high"))
    )
    clustered_df = lookup_join(
        members_df, sizes_df, ["low"], spread_by=["high"], drawn_from=stars_df
    ).fillna({"cluster_size": 1})
    return clustered_df.select("high", "low", "cluster_size").toDF(
        node_col, "cluster_id", "cluster_size"
    )


def contract_to_stars(links: DataFrame) -> DataFrame:
    """Rewire the edges (``high > low``) until each component is a star centred on its smallest node."""
    links = materialize(links.distinct())
    small_star_changed = large_star_changed = True
    while small_star_changed or large_star_changed:
        # Skip small-star once no node has two smaller neighbours: large-star cannot add a second one.
        if small_star_changed:
            links, small_star_changed = _run_contraction_step(_small_star, links)
        links, large_star_changed = _run_contraction_step(_large_star, links)
    return links


def _run_contraction_step(
    step: Callable[[DataFrame], DataFrame], links: DataFrame
) -> tuple[DataFrame, bool]:
    """Run one step and return the new edges and whether any changed.

    The new edges are materialized to truncate their lineage, and the old ones are released.
    """
    observation = Observation()
    new_links = materialize(
        step(links).observe(observation, count_if("moved").alias("moved")).drop("moved")
    )
    release_materialized(links)
    return new_links, observation.get["moved"] > 0


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them."""
    min_neighbour_df = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup_join(links, min_neighbour_df, ["high"], spread_by=["low"])
        .groupBy(expr("if(low = least, high, low) AS high"), col("least").alias("low"))
        .agg(expr("bool_or(low != least) AS moved"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    min_neighbour_df = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(links, min_neighbour_df, ["low"], spread_by=["high"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )
