"""Five-stage pipeline from raw documents to training token ids. Each stage reads the previous stage's stored output.

A stage takes a Spark session, a documents DataFrame and the data directory. All but the last preserve their input
columns. Nulls, duplicate rows and empty input are handled by the underlying ``cupel.llm`` operators. If column names
are duplicated, a stage reads the first match and passes the others through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from cupel.functions import quoted
from cupel.llm import bpe, lines, near_duplicates, queries, toxicity
from cupel.llm.documents import allows_repeated_names, apply_with_temp_columns
from cupel.llm.signatures import MinHash
from cupel.operators.skew import repartition_small_input
from cupel.storage.scratch import materialize


@allows_repeated_names
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using models trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    models = queries.fit_toxicity_models(spark, sf_dir)

    def filter_non_toxic(df: DataFrame) -> DataFrame:
        return toxicity.score_toxicity(df, models).filter(
            col("toxicity") < queries.TOXICITY_THRESHOLD
        )

    return apply_with_temp_columns(
        repartition_small_input(docs), ["toxicity", "log_ratio"], filter_non_toxic
    )


@allows_repeated_names
def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``. Documents left empty are kept."""

    def remove_lines(df: DataFrame) -> DataFrame:
        is_changed = col("n_dropped") > 0
        text = when(is_changed, col("kept_text")).otherwise(col("text"))
        n_chars = when(is_changed, length("kept_text")).otherwise(col("n_chars"))
        return lines.drop_common_lines(df, min_documents=10).withColumns(
            {"text": text, "n_chars": n_chars}
        )

    return apply_with_temp_columns(
        docs, ["n_lines", "n_dropped", "kept_text"], remove_lines
    )


@allows_repeated_names
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return near_duplicates.drop_near_duplicates(
        docs, MinHash(shingle_words=5, threshold=0.8)
    )


@allows_repeated_names
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the production mix of sources, languages and topics."""

    def filter_sampled(df: DataFrame) -> DataFrame:
        return queries.apply_production_mix(df).filter("sampled")

    return apply_with_temp_columns(docs, ["probability", "sampled"], filter_sampled)


@allows_repeated_names
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a round-trip check flag. Null text is treated as empty."""
    encoded_df = bpe.encode_and_decode(docs, queries.resolve_vocabulary_path())
    return encoded_df.select(
        *quoted(
            encoded_df.drop(
                "text", "decoded_text", "n_tokens", "decodes_to_text"
            ).columns
        ),
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded_text") == coalesce("text", lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``. Each result is stored under ``spark.checkpoint.dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
