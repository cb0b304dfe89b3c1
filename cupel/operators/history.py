"""Build SCD Type 2 history from a change log, and run as-of joins against it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when, zeroifnull

from cupel.functions import any_of, asc, column, desc, has_null, is_blank, quoted
from cupel.operators.cleaning import filter_parsed
from cupel.operators.dedupe import keep_first_per_key
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import (
    KeyWindowSpec,
    WindowScan,
    apply_key_windows,
    with_window_columns,
)
from cupel.operators.skew import find_hot_keys, materialize_for_size_estimate


@dataclass(frozen=True)
class HistorySpec:
    """The key, tracked and ordering columns of an entity's SCD Type 2 history.

    ``changed_at`` is the change timestamp column. If a key has several changes with the same timestamp,
    the one with the highest ``sequence`` is used.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    changed_at: str
    sequence: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The columns required to build the history."""
        return [*self.keys, *self.tracked, self.changed_at, *self.sequence]

    def keyed(self, changes_df: DataFrame) -> DataFrame:
        """Drop changes in which any key column is blank."""
        return changes_df.filter(~any_of(map(is_blank, self.keys)))

    def usable(
        self, changes_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the changes that have a key and a timestamp, selecting the required columns and ``extra_cols``."""
        valid_df = filter_parsed(self.keyed(changes_df), ~has_null([self.changed_at]))
        return valid_df.select(quoted(dict.fromkeys([*self.columns, *extra_cols])))


def build_scd2_history(changes_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per version of each key, with ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``.

    A change starts a new version if a tracked value differs from the previous change, using null-safe
    comparison. Versions have no gaps or overlaps, and late-arriving changes are ordered by event time.
    """
    return (
        _build_versions(changes_df, spec)
        .select(*quoted(spec.keys), "version_no", "_state.*", "valid_from", "valid_to")
        .withColumn("is_current", isnull("valid_to"))
    )


def extend_scd2_history(
    history_df: DataFrame,
    change_log_df: DataFrame,
    changes_df: DataFrame,
    spec: HistorySpec,
) -> DataFrame:
    """Incrementally update ``history_df`` with ``changes_df``, which ``change_log_df`` must already include.

    The result equals :func:`build_scd2_history` on the full log. Each key is rebuilt only from the version covering
    its earliest new change. That version summarizes all prior changes, so the work scales with the new changes
    rather than with the length of the history.
    """
    keys = spec.keys
    changed_at = column(spec.changed_at)
    earliest_change_df = changes_df.groupBy(quoted(keys)).agg(
        F.min(changed_at).alias("_since")
    )
    joined_history_df = lookup_join(
        history_df, earliest_change_df, keys, spread_by=["valid_from"]
    )
    affected_df = lookup_join(
        history_df, earliest_change_df, keys, spread_by=["valid_from"], how="inner"
    )
    base_versions_df = materialize_for_size_estimate(
        affected_df.filter(
            "valid_from < _since AND (valid_to IS NULL OR _since <= valid_to)"
        )
    )
    replay_df = lookup_join(
        change_log_df, earliest_change_df, keys, spread_by=spec.sequence, how="inner"
    ).filter(changed_at >= col("_since"))

    base_changes_df = base_versions_df.select(
        *quoted([*keys, *spec.tracked]), col("valid_from").alias(spec.changed_at)
    )
    rebuilt_df = build_scd2_history(
        materialize_for_size_estimate(
            replay_df.unionByName(base_changes_df, allowMissingColumns=True)
        ),
        spec,
    )
    version_offsets_df = base_versions_df.select(
        *quoted(keys), (col("version_no") - 1).alias("_skipped")
    )
    renumbered_df = lookup_join(
        rebuilt_df,
        version_offsets_df,
        keys,
        spread_by=["valid_from"],
        drawn_from=changes_df,
    ).withColumn("version_no", col("version_no") + zeroifnull("_skipped"))
    columns = quoted(history_df.columns)
    return (
        joined_history_df.filter("_since IS NULL OR valid_to < _since")
        .select(columns)
        .union(renumbered_df.select(columns))
    )


def build_transitions(changes_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per transition between consecutive versions.

    The ``before`` struct holds the tracked values in effect from ``since``, and ``after`` holds the values
    that replaced them at ``changed_at``.
    """
    closed_versions_df = _build_versions(changes_df, spec).filter(
        "valid_to IS NOT NULL"
    )
    return closed_versions_df.selectExpr(
        *quoted(spec.keys),
        "_state AS before",
        "_next AS after",
        "valid_from AS since",
        "valid_to AS changed_at",
    )


def join_as_of(
    events_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    at: str,
    columns: Sequence[str],
    event_id: str,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns`` from the version with ``valid_from <= at < valid_to`` to each event, or nulls if none matches.

    A range join would compare each event with every version of its key. Instead, events and versions are
    unioned into one timeline per key, and each event takes the latest preceding version. ``drawn_from`` is a
    proxy for the events in skew detection, as in :func:`~cupel.operators.joins.lookup_join`.
    """
    versions_df = history_df.select(
        *quoted(keys),
        col("valid_from").alias("_at"),
        lit(False).alias("_is_event"),
        struct(struct(quoted(columns)).alias("state"), "valid_to").alias("_version"),
    )
    tagged_events_df = events_df.withColumns(
        {"_at": column(at), "_is_event": lit(True)}
    )
    all_keys_df = (
        (events_df if drawn_from is None else drawn_from)
        .select(quoted(keys))
        .union(history_df.select(quoted(keys)))
    )
    timeline_df = with_window_columns(
        tagged_events_df.unionByName(versions_df, allowMissingColumns=True),
        KeyWindowSpec(
            keys, asc("_at", "_is_event", event_id), before={"_last": "_version"}
        ),
        drawn_from=all_keys_df,
    )
    is_in_effect = expr(
        "_at IS NOT NULL AND (_last.valid_to IS NULL OR _at < _last.valid_to)"
    )
    matched_df = timeline_df.filter("_is_event").withColumn(
        "_state", when(is_in_effect, col("_last.state"))
    )
    return matched_df.select(*quoted(events_df.columns), "_state.*")


def _build_versions(changes_df: DataFrame, spec: HistorySpec) -> DataFrame:
    keys, order_by = spec.keys, asc("valid_from")
    lag_window = KeyWindowSpec(keys, order_by, before={"_previous": "_state"})
    lead_window = KeyWindowSpec(
        keys,
        order_by,
        after={"valid_to": "valid_from", "_next": "_state"},
        number="version_no",
    )

    def compute_versions(df: DataFrame, scan: WindowScan) -> DataFrame:
        states_df = keep_first_per_key(
            df, [*keys, spec.changed_at], desc(*spec.sequence)
        ).select(
            *quoted(keys),
            column(spec.changed_at).alias("valid_from"),
            struct(quoted(spec.tracked)).alias("_state"),
        )
        version_starts_df = (
            scan(states_df, lag_window)
            .filter("_state IS DISTINCT FROM _previous")
            .drop("_previous")
        )
        return scan(version_starts_df, lead_window)

    return apply_key_windows(
        spec.usable(changes_df),
        find_hot_keys(spec.keyed(changes_df), keys),
        compute_versions,
    )
