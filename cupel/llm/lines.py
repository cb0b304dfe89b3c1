"""Remove boilerplate lines that appear in many documents, using only built-in DataFrame functions.

Only hashes and positions are shuffled to count lines and identify the common ones. Each document is then rebuilt from
its original text and the line positions to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from cupel.errors import ConfigError
from cupel.llm.documents import (
    ROW_KEY,
    allows_repeated_names,
    row_key_columns,
    unique_column_name,
    text_or_empty,
    join_aggregated_findings,
)
from cupel.operators.joins import lookup_join
from cupel.operators.skew import materialize_for_size_estimate
from cupel.storage.scratch import materialize

# Use two 64-bit hashes, because a single hash would produce a few collisions in a 100 TB corpus.
_LINE_HASH_COLUMNS = ("hash_high", "hash_low")


@allows_repeated_names
def drop_common_lines(
    docs: DataFrame, *, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the text with common lines removed.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least ``min_length`` characters and appears under at least ``min_documents`` distinct ids, every occurrence
    is dropped, including the first. Other lines keep their content and order.

    All rows are returned. Null or empty text counts as one empty line and gives an empty ``kept_text``. Rows with the
    same id count as one document, but each is cleaned using its own text. Rows with a null id are cleaned but not
    counted. Time and memory are linear in the text length.
    """
    if min_documents < 1:
        raise ConfigError("min_documents must be at least 1")
    line_hashes = materialize(_hash_lines(docs, min_length))
    common_hashes = (
        line_hashes.groupBy(*_LINE_HASH_COLUMNS)
        .agg(count_distinct("doc_id").alias("documents"))
        .filter(col("documents") >= min_documents)
        .select(*_LINE_HASH_COLUMNS)
    )
    lines_to_drop = lookup_join(
        line_hashes,
        materialize_for_size_estimate(common_hashes),
        _LINE_HASH_COLUMNS,
        spread_by=[*ROW_KEY, "position"],
        how="left_semi",
    )

    dropped_col = unique_column_name(docs, "dropped")
    lines_col = unique_column_name(docs, "lines")
    annotated_docs = join_aggregated_findings(
        docs, lines_to_drop, collect_set("position"), dropped_col
    ).withColumns(
        {dropped_col: coalesce(dropped_col, array()), lines_col: _split_lines()}
    )
    kept_positions = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    return (
        annotated_docs.drop("n_lines", "n_dropped", "kept_text")
        .select(
            "*",
            size(lines_col).cast("long").alias("n_lines"),
            size(dropped_col).cast("long").alias("n_dropped"),
            array_join(
                transform(kept_positions, lambda position: get(lines_col, position)),
                "\n",
            ).alias("kept_text"),
        )
        .drop(dropped_col, lines_col)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    exploded = docs.select(*row_key_columns(), _split_lines().alias("lines")).select(
        *ROW_KEY, posexplode("lines").alias("position", "line")
    )
    trimmed = exploded.withColumn("line", btrim("line", lit(string.whitespace)))
    keyed = trimmed.filter(length("line") >= min_length).withColumn(
        "key", _ascii_lower(col("line"))
    )
    hashes = (xxhash64("key"), xxhash64(lit(1), "key"))
    return keyed.select(*ROW_KEY, "position", *hashes).toDF(
        *ROW_KEY, "position", *_LINE_HASH_COLUMNS
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n", -1)


def _ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. For ASCII text, ``lower`` is equivalent to ``translate`` and many times faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
