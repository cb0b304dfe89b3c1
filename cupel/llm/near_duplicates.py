"""Group near duplicates using b-bit MinHash.

1. Sketch each text in a single scan. Link documents with identical shingle sets and keep one representative per set.
2. Within each LSH bucket, connect candidate pairs using bit counts on the packed signatures.
3. Fetch texts only for the resulting clusters, and verify the edges within each cluster on the full shingle sets.
4. Take the connected components of the verified edges as the duplicate groups.

Bucket and cluster sizes are not capped, and no step enumerates all their pairs: see :mod:`cupel.llm.linking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.documents import (
    ROW_KEY,
    allows_repeated_names,
    doc_id,
    row_key_columns,
    unique_column_name,
    text_or_empty,
)
from cupel.llm.linking import block_count, find_spanning_edges
from cupel.llm.signatures import SKETCH_SCHEMA, MinHash
from cupel.llm.tasks import map_slices
from cupel.operators.components import contract_to_stars
from cupel.operators.joins import lookup_join
from cupel.storage.scratch import release_materialized, materialize

# Expected maximum size of one block of a bucket or cluster. A task processes two blocks at a time.
BLOCK_ROWS = 2_048
_BLOCK_BYTES = 2 << 20
_MAX_MISS_PROBABILITY = 0.01


@allows_repeated_names
def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size becomes a
    single shingle. ``component_id`` is the smallest id in the connected component of near duplicates, and only that
    document is ``kept``. Every edge is verified. With the default ``minhash``, the false negative probability for a
    pair exactly at the threshold is below one in 100,000. ``block_rows`` only controls how the work is partitioned.

    Texts are never truncated. Null or blank text has no shingles and matches nothing. Rows with the same id are one
    document, which can match through any of its texts. A row with a null id matches nothing, has no component and is
    kept. Other columns are ignored.
    """
    sketches, star_edges = _sketch_and_cluster(docs, minhash, block_rows)
    component_id = coalesce("low", "doc_id").alias("component_id")
    joined = lookup_join(
        sketches,
        star_edges.withColumnRenamed("high", "doc_id"),
        ["doc_id"],
        spread_by=["text_hash"],
    )
    return joined.select(
        "doc_id", "n_shingles", component_id, isnull("low").alias("kept")
    )


@allows_repeated_names
def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all columns, deduplicated by id and text."""
    sketches, star_edges = _sketch_and_cluster(docs, minhash, BLOCK_ROWS)
    dropped_col = unique_column_name(docs, "dropped")
    retained_docs = docs.join(
        star_edges.select(col("high").alias(dropped_col)),
        doc_id() == col(dropped_col),
        "left_anti",
    )
    has_duplicate_rows = (
        not sketches.groupBy(*ROW_KEY).count().filter("count > 1").isEmpty()
    )
    return (
        retained_docs.dropDuplicates(["doc_id", "text"])
        if has_duplicate_rows
        else retained_docs
    )


def _sketch_and_cluster(
    docs: DataFrame, minhash: MinHash, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and an edge from each duplicate (``high``) to its group's smallest id (``low``)."""
    if not minhash.is_valid or minhash.miss_probability > _MAX_MISS_PROBABILITY:
        raise ConfigError(
            f"{minhash} is out of range, or its bands have too many rows for its threshold"
        )
    texts = docs.select(*row_key_columns(), text_or_empty().alias("text"))
    sketches = materialize(
        map_slices(
            texts.withColumn("size", octet_length("text")),
            lambda batch: [
                *batch.select([*ROW_KEY, "size"]).columns,
                *minhash.sketch(batch["text"]),
            ],
            f"doc_id long, text_hash long, size int, {SKETCH_SCHEMA}",
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    # Give shingle sets surrogate ids, because one document id may have several sets. Materializing keeps the ids stable.
    shingle_sets = materialize(
        valid_sketches.groupBy("digest")
        .agg(
            F.min(struct(*ROW_KEY, "size", "signature", "bands")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            "digest", "copies", "first.*", monotonically_increasing_id().alias("id")
        )
    )
    representatives = shingle_sets.filter("copies > 1").select(
        "digest", col("doc_id").alias("other")
    )
    exact_matches = lookup_join(
        valid_sketches, representatives, ["digest"], spread_by=["doc_id"], how="inner"
    ).select("doc_id", "other")

    bucket_members = _bucket_members(shingle_sets, block_rows)
    clusters = contract_to_stars(
        find_spanning_edges(bucket_members, minhash.compare_signatures)
    )
    cluster_members = _cluster_members(clusters, shingle_sets, texts, block_rows)
    verified_edges = find_spanning_edges(cluster_members, minhash.compare_sets)
    near_matches = (
        lookup_join(
            verified_edges,
            shingle_sets.selectExpr("id AS low", "doc_id AS other"),
            ["low"],
            spread_by=["high"],
            how="inner",
        )
        .join(shingle_sets.selectExpr("id AS high", "doc_id"), "high")
        .select("doc_id", "other")
    )
    edges = exact_matches.union(near_matches).filter("doc_id != other")
    star_edges = contract_to_stars(
        edges.selectExpr(
            "greatest(doc_id, other) AS high", "least(doc_id, other) AS low"
        )
    )
    release_materialized(shingle_sets, bucket_members, clusters, cluster_members)
    return sketches, star_edges


def _bucket_members(shingle_sets: DataFrame, block_rows: int) -> DataFrame:
    """Return the signatures in each bucket with at least two members, deduplicating buckets with identical members."""
    bands = shingle_sets.select("id", explode("bands").alias("group"))
    candidate_buckets = materialize(
        bands.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("id")).alias("members"))
        .filter("size > 1")
        .groupBy("members", "size")
        .agg(F.min("group").alias("group"))
        .select("group", ceil(col("size") / block_rows).cast("int").alias("blocks"))
    )
    members = lookup_join(
        bands, candidate_buckets, ["group"], spread_by=["id"], how="inner"
    )
    return materialize(
        members.join(shingle_sets.select("id", "signature"), "id").withColumn(
            "load", lit(1 / block_rows)
        )
    )


def _cluster_members(
    star_edges: DataFrame, shingle_sets: DataFrame, texts: DataFrame, block_rows: int
) -> DataFrame:
    """Return the signatures and texts in each candidate cluster."""
    assignments = (
        star_edges.select("high", "low")
        .union(star_edges.select("low", "low").distinct())
        .toDF("id", "group")
    )
    load = greatest(lit(1 / block_rows), col("size") / _BLOCK_BYTES)
    members = materialize(
        assignments.join(shingle_sets, "id").select(
            "group", "id", *ROW_KEY, "signature", load.alias("load")
        )
    )
    block_counts = members.groupBy("group").agg(block_count().alias("blocks"))
    members_with_counts = materialize(
        lookup_join(members, block_counts, ["group"], spread_by=["id"])
    )
    return materialize(
        texts.join(members_with_counts, list(ROW_KEY)).distinct().drop(*ROW_KEY)
    )
