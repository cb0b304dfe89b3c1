"""Score texts for toxicity by comparing their likelihood under a toxic and a non-toxic language model.

Spark computes n-gram counts over the labelled texts. The most frequent entries form the models in
:mod:`cupel.llm.kneser_ney`, which are broadcast so that scoring takes a single scan with no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, xxhash64

from cupel.errors import ConfigError
from cupel.llm.documents import allows_repeated_names, doc_id, text_or_empty
from cupel.llm.kneser_ney import ClassModels, Table, lag_codes, tokenize
from cupel.llm.ragged import find_run_starts
from cupel.llm.tasks import broadcast, map_slices, with_computed_columns
from cupel.storage.scratch import release_materialized, materialize


@allows_repeated_names
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_entries: int = 300_000,
) -> ClassModels:
    """Train the models on the full text of the ``docs`` whose id has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` ids per class are sampled by hash. The bigram, word and stem tables each keep up to
    ``max_entries`` of their most frequent entries, which bounds the model size at about 200 bytes per entry.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. Every row of a
    labelled id is counted, and null texts contribute nothing. If either class has no examples, the models are identical.
    """
    if max_examples < 1 or max_entries < 1:
        raise ConfigError("max_examples and max_entries must be at least 1")
    valid_labels_df = labels.select(doc_id(), col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    hash_ordered_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
    )
    sampled_df = (
        hash_ordered_df.filter("toxic = 1")
        .limit(max_examples)
        .union(hash_ordered_df.filter("toxic = 0").limit(max_examples))
    )
    examples_df = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )

    schema = (
        "previous long, word long, stem long, count long, toxic long, contexts long"
    )
    bigrams_df = materialize(
        map_slices(examples_df, _count_bigrams, schema)
        .groupBy("previous", "word", "stem")
        .agg(
            F.sum("count").alias("count"),
            F.sum("toxic").alias("toxic"),
            bit_count(bit_or("contexts")).alias("toxic_contexts"),
        )
    )
    words_df = materialize(
        bigrams_df.groupBy("word", "stem").agg(
            *_continuation_counts(), F.sum("count").alias("occurrences")
        )
    )
    stems_df = words_df.groupBy("stem").agg(*_continuation_counts())
    toxic_fraction = (
        words_df.agg(expr("try_divide(sum(toxic), sum(count))").cast("double")).first()[
            0
        ]
        or 0.0
    )
    tables = [
        _keep_most_frequent(df, max_entries)
        for df in (bigrams_df.filter("count > 1"), words_df, stems_df)
    ]
    release_materialized(bigrams_df, words_df)
    return ClassModels(*tables, toxic_fraction)


@allows_repeated_names
def score_toxicity(
    docs: DataFrame, models: ClassModels, *, prior: float = 0.1, span_words: int = 500
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``log_ratio``, the per-word log-likelihood ratio of toxic to non-toxic.

    The score is the posterior probability that a text of ``span_words`` words with this ratio is toxic, given the
    base rate ``prior``. It therefore reflects the density of toxic expressions, not the length of the text.

    Only the full ``text`` is read, and each row is scored independently. A text that is null or has no words gets
    toxicity 0 and a null ratio.
    """
    if not 0 < prior < 1:
        raise ConfigError("The prior must lie between 0 and 1")
    broadcast_models = broadcast(docs.sparkSession, models)
    prior_log_odds = math.log(prior / (1 - prior))

    def score_batch(texts: pa.Array) -> list:
        toxic_loglik, non_toxic_loglik = broadcast_models.value.mean_log_likelihoods(
            texts
        )
        log_ratios = toxic_loglik - non_toxic_loglik
        scores = (1 + np.tanh((prior_log_odds + span_words * log_ratios) / 2)) / 2
        return [np.nan_to_num(scores), pa.array(log_ratios, mask=np.isnan(log_ratios))]

    return with_computed_columns(
        docs, ["text"], score_batch, "toxicity double, log_ratio double"
    )


def _count_bigrams(examples: pa.RecordBatch) -> list:
    """Count the bigrams in a batch. ``contexts`` is a 64-bit hash bitmap of the words preceding each in toxic text."""
    tokens = tokenize(examples["text"])
    token_labels = np.repeat(
        examples["toxic"].to_numpy().astype(np.int64), np.diff(tokens.offsets)
    )
    context_bits = token_labels << (
        tokens.words[lag_codes(tokens.previous, tokens.offsets, len(tokens.words) - 1)]
        & 63
    )

    order = np.argsort(tokens.codes.astype(np.int64) << 32 | tokens.previous)
    starts = find_run_starts(tokens.codes[order], tokens.previous[order])
    codes = tokens.codes[order[starts]]
    previous_codes = tokens.previous[order[starts]]
    counts = np.diff(starts, append=len(order)), np.add.reduceat(
        token_labels[order], starts
    )
    keys = tokens.words[previous_codes], tokens.words[codes], tokens.stems[codes]
    return [*keys, *counts, np.bitwise_or.reduceat(context_bits[order], starts)]


def _continuation_counts() -> list[Column]:
    """Build aggregates that count each distinct n-gram once, split proportionally between the classes.

    Casting to decimal makes the result independent of summation order.
    """
    return [
        F.count("*").alias("count"),
        F.sum(expr("toxic / count").cast("decimal(8,6)")).alias("toxic"),
    ]


def _keep_most_frequent(df: DataFrame, limit: int) -> Table:
    """Collect the entries above the lowest count cutoff that keeps at most ``limit``, found from a count histogram."""
    cutoff = cumulative_entries = 0
    for count, num_entries in sorted(
        df.groupBy("count").count().collect(), reverse=True
    ):
        cumulative_entries += num_entries
        if cumulative_entries > limit:
            cutoff = count
            break
    arrow_table = (
        df.filter(col("count") > cutoff)
        .withColumn("toxic", col("toxic").cast("double"))
        .toArrow()
    )
    return {name: arrow_table[name].to_numpy() for name in arrow_table.column_names}
