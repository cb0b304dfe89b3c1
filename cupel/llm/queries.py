"""Queries that run each operator on a full table with production parameters, given a session and a data directory.

The directory contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Large output values are
reported as digests, which is sufficient for comparing two runs.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from cupel.errors import ConfigError
from cupel.llm import (
    bpe,
    licenses,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    sharding,
    substrings,
    top_k,
    toxicity,
)
from cupel.llm.documents import unique_column_name, text_or_empty
from cupel.llm.kneser_ney import ClassModels
from cupel.llm.signatures import MinHash
from cupel.operators.skew import repartition_small_input
from cupel.storage.scratch import materialize

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.json"

# Phrases that are always reported, regardless of how the rules evaluate their context.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Documents have no topic labels, so these markers classify them into broad content categories.
TOPIC_MARKERS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "tabular": (" | ", "\t"),
    "technical": ("=", "{", "://"),
    "contact": ("@",),
}
SOURCE_TARGET = mixing.MixTarget(exponent=0.5)
LANGUAGE_TARGET = mixing.MixTarget({"en": 0.5}, exponent=0.7)
TOPIC_TARGET = mixing.MixTarget(exponent=0.9)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by Euclidean distance for each vector whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings_df.filter("vec_id % 100 = 0"), embeddings_df, k=10
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 fixed-point inner products for each vector whose id is divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return top_k.top_inner_products(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, k=5, scale=256
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in 10 or more documents, and return line counts and a digest per document."""
    deduped_df = lines.drop_common_lines(
        _read_document_texts(spark, data_dir), min_documents=10, min_length=1
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 20 or more words that occur earlier, and return word counts and a digest per document."""
    deduped_df = substrings.remove_repeated_spans(
        _read_document_texts(spark, data_dir), min_words=20
    )
    normalized_text = regexp_replace(
        btrim("kept_text", lit(string.whitespace)), r"\s{2,}|[\x09-\x0D]", " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a word-bigram Jaccard similarity of at least 0.8."""
    return near_duplicates.group_near_duplicates(
        _read_document_texts(spark, data_dir), MinHash(shingle_words=2, threshold=0.8)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_document_texts(spark, data_dir), resolve_vocabulary_path(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for eight equally weighted shards, and its shard after adding a ninth.

    Only the id determines the shard, so identical texts may land in different shards. ``size`` is the text's length
    in bytes plus one separator.
    """
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        materialize(records_df), [1] * NUM_SHARDS, tie_breakers=["size", "text_crc32"]
    )
    new_shard = sharding.shard_for_key(col("doc_id"), [1] * (NUM_SHARDS + 1))
    return sharded_df.select(
        *records_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, base phrase positions and highest detection confidence."""
    scanned_df = licenses.scan_licenses(
        _read_document_texts(spark, data_dir), pinned=BASE_PHRASES
    )
    scanned_df = scanned_df.withColumn(
        "base", F.filter("licenses", lambda detection: detection["pinned"])
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _format_labels("base.label").alias("base_labels"),
        _format_labels("licenses.label").alias("labels"),
        coalesce(array_max("licenses.confidence"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and flags for a 50% token budget that rebalances source, language and topic."""
    mixed_df = apply_production_mix(
        repartition_small_input(read_table(spark, data_dir, "documents"))
    )
    derived_columns = (
        _classify_topic().alias("topic"),
        mixing.word_count(text_or_empty()).alias("n_tokens"),
    )
    return mixed_df.select(
        "doc_id", "source", "lang", *derived_columns, "probability", "sampled"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained without the labels of the 25% holdout set."""
    scored_df = toxicity.score_toxicity(
        _read_document_texts(spark, data_dir), fit_toxicity_models(spark, data_dir)
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    columns = {
        "held_out": _is_held_out(),
        "score": col("toxicity"),
        "predicted": predicted,
    }
    return scored_df.withColumns(columns).select("doc_id", *columns)


def fit_toxicity_models(spark: SparkSession, data_dir: str) -> ClassModels:
    """Fit toxicity models on the labelled documents, excluding those held out for evaluation."""
    return toxicity.fit_toxicity(
        _read_document_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def apply_production_mix(docs: DataFrame) -> DataFrame:
    """Add ``probability`` and ``sampled`` using the production source, language and topic targets."""
    topic_col = unique_column_name(docs, "topic")
    targets = {
        topic_col: TOPIC_TARGET,
        "lang": LANGUAGE_TARGET,
        "source": SOURCE_TARGET,
    }
    token_count = mixing.word_count(text_or_empty())
    return mixing.mix_to_targets(
        docs.withColumn(topic_col, _classify_topic()),
        targets,
        tokens=token_count,
        budget=0.5,
    ).drop(topic_col)


def resolve_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path under ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return str(Path(directory, VOCABULARY_FILE))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the named query's expected result. It is not designed to scale."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _classify_topic() -> Column:
    return mixing.classify_topic_by_markers(
        text_or_empty(), TOPIC_MARKERS, default="prose"
    )


def _format_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
