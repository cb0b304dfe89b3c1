"""Profile sources before they are configured. Each operator accepts any number of named sources.

Values are compared as trimmed strings, and blanks count as missing. Each profiled subject (a column or
column pair) is assigned a ``subject_no``. Values are aggregated by that number, so two shuffles cover
all columns of all sources.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, combinations_with_replacement, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_size,
    broadcast,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    getbit,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cupel.concurrency import map_concurrently
from cupel.functions import (
    column,
    constant,
    non_blank,
    parse_type,
    quote,
    quoted,
    tolerant_cast,
)
from cupel.operators.cleaning import trim_text
from cupel.operators.joins import lookup_join
from cupel.operators.schemas import union_all
from cupel.operators.skew import (
    find_hot_keys,
    is_broadcastable,
    materialize_for_size_estimate,
    repartition_small_input,
)
from cupel.session import session_defaults
from cupel.sources.literals import literal_table
from cupel.storage.scratch import materialize

Sources = Mapping[str, DataFrame]

# High-cardinality threshold: pairs involving a column with more distinct values rarely repeat within a task.
MANY_VALUES = 10_000
# Maximum number of duplicate-value hashes broadcast per source to identify values that occur only once.
MAX_REPEATED_VALUES = 1_000_000

# A task's aggregation hash table is about ten times the size of its compressed input.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def preview(sources: Sources, position_col: str, num_rows: int = 20) -> DataFrame:
    """Return each source's first ``num_rows`` rows by unique ``position_col``, as is, with its row and column counts.

    The cutoff is computed from the position column alone, so the Parquet reader can skip all other data beyond it.
    """
    records = {
        dataset: _to_records(dataset, df, position_col)
        for dataset, df in sources.items()
    }
    position = column(position_col)
    positions_df = union_all(
        df.select("dataset", position).orderBy(position).limit(num_rows)
        for df in records.values()
    )
    cutoffs = dict(positions_df.groupBy("dataset").agg(F.max(position)).collect())
    preview_df = union_all(
        df.filter(position <= lit(cutoffs.get(dataset)))
        for dataset, df in records.items()
    )
    row_counts_df = (
        union_all(records.values())
        .groupBy("dataset")
        .agg(F.count("*").alias("row_count"))
    )
    return preview_df.join(row_counts_df, "dataset").select(
        "dataset",
        row_number()
        .over(Window.partitionBy("dataset").orderBy(position))
        .alias("row_no"),
        position,
        "column_names",
        "cell_values",
        array_size("column_names").alias("column_count"),
        "row_count",
    )


def profile_columns(sources: Sources) -> DataFrame:
    """Compute each column's exact missing and distinct counts, maximum length and most frequent value.

    Large sources are profiled eagerly with small partitions, so more input means more tasks rather than larger ones.
    """
    subjects, cells_df = _unpivot_sources(sources)
    value_counts_df = cells_df.groupBy("subject_no", "value").count()
    profiles_df = value_counts_df.groupBy("subject_no").agg(
        F.sum("count").alias("row_count"),
        expr("sum(count) FILTER (WHERE value IS NULL) AS missing_count"),
        F.count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        _most_frequent_value().alias("top_value"),
        expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
        # Including collect_set makes Spark keep one aggregation buffer per column instead of sorting all values.
        expr("array_min(collect_set(value IS NOT NULL)) AS never_missing"),
    )
    labelled_df = (
        _join_subject_labels(profiles_df, subjects, ["dataset", "column_name"])
        .fillna(
            {
                "row_count": 0,
                "missing_count": 0,
                "distinct_count": 0,
                "never_missing": True,
            }
        )
        .withColumn("is_unique", expr("missing_count + distinct_count = row_count"))
    )
    if is_broadcastable(cells_df):
        return labelled_df
    with session_defaults(cells_df.sparkSession, _SMALL_PARTITION_CONF):
        return materialize(labelled_df)


def rank_key_candidates(sources: Sources) -> DataFrame:
    """Rank every column and column pair by the number of rows it would retain as the primary key.

    All counts are exact. Pairs containing a value that occurs once are always distinct, so they are counted map-side.
    Low-cardinality pairs are partially aggregated before the shuffle. Pairs with a rare value would not benefit from
    that, so the value is shuffled once with an array of its partner values and exploded into pairs afterwards.
    """
    spark = next(iter(sources.values())).sparkSession
    candidate_counts = (math.comb(len(df.columns) + 1, 2) for df in sources.values())
    subject_offsets = dict(
        zip(sources, accumulate(candidate_counts, initial=0), strict=False)
    )

    def build_candidates(
        dataset: str,
    ) -> tuple[list[tuple[str, str]], DataFrame, DataFrame]:
        df = sources[dataset]
        distinct_ratios = _find_high_cardinality_columns(df)
        ordered_cols = [
            *distinct_ratios,
            *(name for name in df.columns if name not in distinct_ratios),
        ]
        pairs = combinations_with_replacement(ordered_cols, 2)
        subjects = [
            (dataset, ",".join(name for name in df.columns if name in pair))
            for pair in pairs
        ]
        return subjects, *_build_key_pair_candidates(
            df, ordered_cols, distinct_ratios, subject_offsets[dataset]
        )

    subjects, common_dfs, rare_dfs = zip(
        *map_concurrently(spark, build_candidates, list(sources)), strict=True
    )
    counts_df = (
        _count_pairs(union_all(common_dfs))
        .union(_count_pairs(union_all(rare_dfs).repartition("first_no", "one")))
        .withColumn(
            "keys",
            expr(
                "CASE WHEN one IS NULL OR other IS NULL THEN 0 WHEN one = '' THEN count ELSE 1 END"
            ),
        )
        .groupBy(expr("first_no + partner_no AS subject_no"))
        .agg(
            expr("sum(if(keys = 0, count, 0)) AS missing_rows"),
            expr("sum(if(keys = 0, 0, count - keys)) AS duplicate_rows"),
            F.sum("keys").alias("distinct_keys"),
        )
    )
    is_composite = col("key_columns").contains(",")
    rank_window = Window.partitionBy("dataset").orderBy(
        desc("distinct_keys"), is_composite, "key_columns"
    )
    labelled_df = _join_subject_labels(
        counts_df, list(chain(*subjects)), ["dataset", "key_columns"]
    ).fillna(0)
    return labelled_df.withColumn("key_rank", row_number().over(rank_window))


def find_foreign_keys(sources: Sources, keys: Mapping[str, str]) -> DataFrame:
    """Find foreign key candidates, with the count and fraction of their distinct values that match a source's key.

    Instead of joining every column to every key, a single shuffle by value records which columns contain each value.
    """
    subjects, cells_df = _unpivot_sources(sources)
    parents_by_key_no = {subjects.index(key): key[0] for key in keys.items()}
    # Bitmap with one bit per column, packed into 64-bit words.
    bitmap_words = [
        expr(
            f"bit_or(if(subject_no DIV 64 = {word}, shiftleft(1L, subject_no % 64), 0))"
        )
        for word in range(math.ceil(len(subjects) / 64))
    ]
    bitmaps_df = (
        cells_df.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(array(*bitmap_words).alias("bits"))
    )
    overlaps_df = (
        bitmaps_df.groupBy("bits")
        .count()
        .withColumn("subject_no", explode(sequence(lit(0), lit(len(subjects) - 1))))
        .filter("getbit(bits[int(subject_no DIV 64)], subject_no % 64) = 1")
    )

    def count_matches(key_no: int, parent: str) -> Column:
        is_in_key = getbit(get("bits", key_no // 64), lit(key_no % 64)) == 1
        match_count = F.sum(
            when(is_in_key & (col("subject_no") != key_no), col("count"))
        )
        return struct(lit(parent).alias("parent"), match_count.alias("matched_values"))

    counts_df = overlaps_df.groupBy("subject_no").agg(
        F.sum("count").alias("distinct_values"),
        array(*starmap(count_matches, parents_by_key_no.items())).alias("matches"),
    )
    return (
        _join_subject_labels(counts_df, subjects, ["dataset", "column_name"])
        .select("dataset", "column_name", "distinct_values", inline("matches"))
        .filter("matched_values > 0")
        .withColumn("matched_share", col("matched_values") / col("distinct_values"))
    )


def count_cast_failures(
    sources: Sources, casts: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the values that are blank, cast successfully or would silently become null, per dataset and cast."""

    def get_cast_outcome(df: DataFrame, name: str, target_type: str) -> Column:
        """Return an empty string if the cast succeeds, null if the value is blank, or else the value that failed."""
        converted = tolerant_cast(
            name, df.schema[name].dataType, parse_type(target_type)
        )
        return when(isnull(converted), non_blank(name)).otherwise("")

    subjects, outcome_dfs = [], []
    for dataset, df in sources.items():
        if column_casts := casts[dataset].items():
            outcome_dfs.append(
                _unpivot_values(
                    df,
                    [get_cast_outcome(df, *cast) for cast in column_casts],
                    first_no=len(subjects),
                )
            )
            subjects += [
                (dataset, name, target_type) for name, target_type in column_casts
            ]

    value_counts_df = union_all(outcome_dfs).groupBy("subject_no", "value").count()
    counts_df = value_counts_df.groupBy("subject_no").agg(
        expr("sum(count) FILTER (WHERE value IS NULL) AS blank_count"),
        expr("sum(count) FILTER (WHERE value = '') AS converted_count"),
        expr("sum(count) FILTER (WHERE value != '') AS failed_count"),
        _most_frequent_value().alias("top_failed_value"),
    )
    return _join_subject_labels(
        counts_df, subjects, ["dataset", "column_name", "target_type"]
    ).fillna(0)


def compare_repeated_keys(
    sources: Sources, keys: Mapping[str, str], position_col: str
) -> DataFrame:
    """Report the row count, distinct version count and differing columns for each non-blank duplicate key.

    Duplicates are detected from the key column alone, and only their rows are compared in full.
    """
    columns_by_dataset = {
        dataset: [name for name in df.columns if name != position_col]
        for dataset, df in sources.items()
    }
    records_df = union_all(
        _to_records(
            dataset,
            trim_text(df),
            position_col,
            non_blank(keys[dataset]).alias("record_key"),
        )
        for dataset, df in sources.items()
    ).filter("record_key IS NOT NULL")
    join_keys = ["record_key", "dataset"]
    duplicate_keys_df = materialize_for_size_estimate(
        records_df.groupBy(join_keys).count().filter("count > 1").select(join_keys)
    )
    versions_df = (
        lookup_join(
            records_df,
            duplicate_keys_df,
            join_keys,
            spread_by=[position_col],
            how="inner",
        )
        .groupBy(*join_keys, "cell_values")
        .agg(
            F.count("*").alias("copies"),
            F.min(quote(position_col)).alias("first_position"),
        )
    )
    column_names = get(
        constant([columns_by_dataset], "array<map<string, array<string>>>"), 0
    )[col("dataset")]

    def get_name_if_differing(index: int) -> Column:
        # Use a one-element slice so that min and max compare nulls instead of ignoring them.
        cell = F.slice("cell_values", index + 1, 1)
        return when(F.min(cell) != F.max(cell), get(column_names, index))

    differing_cols = map(
        get_name_if_differing, range(max(map(len, columns_by_dataset.values())))
    )
    return versions_df.groupBy("dataset", "record_key").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
        F.min("first_position").alias(f"first_{position_col}"),
    )


def to_cell_arrays(columns: Sequence[str]) -> list[Column]:
    """Pack columns into ``column_names`` and ``cell_values`` arrays, so different sources share one schema."""
    return [
        constant(list(columns), "array<string>").alias("column_names"),
        array(*(call_function("string", name) for name in quoted(columns))).alias(
            "cell_values"
        ),
    ]


def _find_high_cardinality_columns(df: DataFrame) -> dict[str, float]:
    """Estimate distinct ratios of a large source's high-cardinality columns, highest first. Affects only the plan."""
    if is_broadcastable(df):
        return {}
    row_count, *distinct_counts = df.agg(
        F.count("*"), *map(approx_count_distinct, quoted(df.columns))
    ).first()
    ranked = sorted(zip(distinct_counts, df.columns, strict=True), reverse=True)
    return {name: count / row_count for count, name in ranked if count > MANY_VALUES}


def _build_key_pair_candidates(
    df: DataFrame,
    columns: Sequence[str],
    distinct_ratios: Mapping[str, float],
    first_no: int,
) -> tuple[DataFrame, DataFrame]:
    """Emit each cell as ``one``, with an empty string followed by the row's later cells as ``partners``.

    ``one`` is empty if its value is known to occur once. Returns (common, rare), where rare holds the remaining
    values of the ``distinct_ratios`` columns, excluding hot keys. Those columns must come first in ``columns``.
    """
    subject_offsets = constant(
        list(accumulate(range(len(columns), 1, -1), initial=first_no)), "array<int>"
    )
    cells_df = repartition_small_input(df).select(
        array(*map(non_blank, columns)).alias("cells")
    )
    keys_df = cells_df.select("cells", posexplode("cells").alias("index", "one"))
    if nearly_unique_cols := [
        name for name, ratio in distinct_ratios.items() if ratio > 1 / 2
    ]:
        keys_df = _blank_singleton_values(keys_df, df, nearly_unique_cols)

    is_rare = (
        expr(f"index < {len(distinct_ratios)} AND coalesce(one, '') != ''")
        if distinct_ratios
        else lit(False)
    )
    if distinct_ratios and (
        hot_keys := find_hot_keys(keys_df.filter(is_rare), ["index", "one"])
    ):
        is_rare &= ~hot_keys.condition
    partners = expr(
        "array_prepend(slice(cells, index + 2, size(cells)), '') AS partners"
    )
    output_cols = get(subject_offsets, col("index")).alias("first_no"), "one", partners
    return keys_df.filter(~is_rare).select(*output_cols), keys_df.filter(
        is_rare
    ).select(*output_cols)


def _blank_singleton_values(
    keys_df: DataFrame, source_df: DataFrame, leading_cols: Sequence[str]
) -> DataFrame:
    """Set ``one`` to an empty string where it occurs once in its column, for the ``leading_cols`` of ``source_df``.

    Only hashes are shuffled; a collision just leaves the value unchanged. Columns are selected in ascending order
    of their duplicate value count, as long as the total stays within ``MAX_REPEATED_VALUES``.
    """
    cells_df = _unpivot_values(
        source_df, [non_blank(name) for name in leading_cols], first_no=0
    )
    hash_counts_df = cells_df.groupBy(
        "subject_no", xxhash64("subject_no", "value").alias("repeated")
    ).count()
    duplicates_df = materialize(hash_counts_df.filter("count > 1").drop("count"))
    duplicate_counts = dict.fromkeys(range(len(leading_cols)), 0) | dict(
        duplicates_df.groupBy("subject_no").count().collect()
    )
    sorted_indices = sorted(duplicate_counts, key=duplicate_counts.get)
    selected_indices = sorted_indices[
        : bisect_right(
            list(accumulate(map(duplicate_counts.get, sorted_indices))),
            MAX_REPEATED_VALUES,
        )
    ]

    lookup_df = broadcast(
        duplicates_df.filter(col("subject_no").isin(selected_indices))
        .select("repeated")
        .distinct()
    )
    is_singleton = (
        col("index").isin(selected_indices) & isnotnull("one") & isnull("repeated")
    )
    joined_df = keys_df.join(
        lookup_df, xxhash64("index", "one") == col("repeated"), "left"
    )
    return joined_df.withColumn(
        "one", when(is_singleton, "").otherwise(col("one"))
    ).drop("repeated")


def _count_pairs(keys_df: DataFrame) -> DataFrame:
    """Count occurrences of each pair. If ``one`` is null or empty, ``other`` is grouped only by whether it is null."""
    pairs_df = keys_df.select(
        "first_no", "one", posexplode("partners").alias("partner_no", "other")
    )
    return (
        pairs_df.withColumn("other", expr("if(one != '', other, left(other, 0))"))
        .groupBy(*pairs_df.columns)
        .count()
    )


def _to_records(
    dataset: str, df: DataFrame, position_col: str, *extra_cols: Column
) -> DataFrame:
    cell_arrays = to_cell_arrays([name for name in df.columns if name != position_col])
    return df.select(
        lit(dataset).alias("dataset"), quote(position_col), *cell_arrays, *extra_cols
    )


def _unpivot_sources(sources: Sources) -> tuple[list[tuple[str, str]], DataFrame]:
    """Return the ordered (dataset, column) subjects and all cells unpivoted to (``subject_no``, ``value``) rows."""
    subjects, cell_dfs = [], []
    for dataset, df in sources.items():
        cell_dfs.append(
            _unpivot_values(
                df, [non_blank(name) for name in df.columns], first_no=len(subjects)
            )
        )
        subjects += [(dataset, name) for name in df.columns]
    return subjects, union_all(cell_dfs)


def _unpivot_values(
    df: DataFrame, values: Sequence[Column], first_no: int
) -> DataFrame:
    """Unpivot to one row per input row and ``value``, numbering the values from ``first_no`` in ``subject_no``."""
    exploded_df = df.select(posexplode(array(*values)).alias("index", "value"))
    return exploded_df.select((col("index") + first_no).alias("subject_no"), "value")


def _join_subject_labels(
    results_df: DataFrame,
    subjects: Sequence[tuple[str, ...]],
    label_cols: Sequence[str],
) -> DataFrame:
    """Replace ``subject_no`` with the subject's labels. Subjects without results get a row of nulls."""
    schema = {"subject_no": "int", **dict.fromkeys(label_cols, "string")}
    label_rows = [(subject_no, *subject) for subject_no, subject in enumerate(subjects)]
    return (
        literal_table(results_df.sparkSession, schema, label_rows)
        .join(results_df, "subject_no", "left")
        .drop("subject_no")
    )


def _most_frequent_value() -> Column:
    """Aggregate value counts to the most frequent non-empty value, breaking ties by the smallest value."""
    return expr("(min(struct(-count, value)) FILTER (WHERE value != '')).value")
