"""Test sketches and models against brute-force Python implementations, since they have no exact SQL equivalent."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cupel.functions import asc
from cupel.jobs.models import customer_segments, revenue_forecast
from cupel.jobs.profiling import (
    PERCENTILES,
    approx_amount_quantiles,
    approx_column_profile,
    approx_hot_keys,
)
from cupel.jobs.revenue import approx_monthly_buyers
from cupel.jobs.sql import load_statements
from cupel.operators.components import cluster_by_shared_values
from cupel.operators.forecast import forecast_daily_totals
from cupel.operators.segments import fit_segmentation
from cupel.operators.sketches import estimate_frequent_values
from cupel.shop.model import FOREIGN_KEYS
from cupel.shop.tables import Shop
from tests.support import make_df, query, collect_sorted


@pytest.fixture(params=["sample_shop", "hostile_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_profile_has_exact_row_counts_and_distinct_counts_within_tolerance(
    spark, data_dir
):
    exact = {
        row[:2]: row[2:5]
        for row in query(data_dir, load_statements()["column_profile"])[1]
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(approx_column_profile(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for column, (row_count, missing_count, estimate) in estimates.items():
        assert (row_count, missing_count) == exact[column][:2]
        assert (
            is_close(estimate, exact[column][2])
            and estimate <= row_count - missing_count
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    quantiles = collect_sorted(approx_amount_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(PERCENTILES)
    shop = Shop(spark, data_dir)
    amounts = {
        (dataset, column): [
            value
            for (value,) in collect_sorted(
                shop.cleaned(dataset).select(column).dropna()
            )
        ]
        for dataset, column in {row[:2] for row in quantiles}
    }
    for dataset, column, percentile, count, value in quantiles:
        values = amounts[dataset, column]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - (count / 1000 + 1)
            <= count * percentile / 100
            <= max_rank + (count / 1000 + 1)
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    hot_keys = collect_sorted(approx_hot_keys(spark, data_dir))
    for dataset, keys in FOREIGN_KEYS.items():
        for column in keys:
            values = collect_sorted(Shop(spark, data_dir).raw(dataset), column)
            counts = Counter((value or "").strip(" ") for (value,) in values)
            reported, total = {
                row[2]: row[3:] for row in hot_keys if row[:2] == (dataset, column)
            }, counts.total()
            assert {
                value for value, count in counts.items() if count >= total / 100
            } <= reported.keys()
            for value, (estimate, row_count) in reported.items():
                assert row_count == total and counts[value] >= total / 200 >= abs(
                    estimate - counts[value]
                )


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(1_000_000).selectExpr(key_expr)
    assert collect_sorted(
        estimate_frequent_values({"rows": df}, 0.01), "key_value"
    ) == [("-1",)]


def test_buyer_estimates_use_calendar_month_windows(spark, data_dir):
    orders = collect_sorted(
        Shop(spark, data_dir).valid("orders"), "order_timestamp", "customer_id"
    )
    purchases = [
        (ordered_at.year * 12 + ordered_at.month, customer_id)
        for ordered_at, customer_id in orders
    ]
    estimates = collect_sorted(approx_monthly_buyers(spark, data_dir))
    assert len(estimates) == len(dict(purchases))
    for year_month, order_count, *buyer_counts in estimates:
        month = int(year_month[:4]) * 12 + int(year_month[5:])
        assert order_count == sum(order_month == month for order_month, _ in purchases)
        for estimate, window_start in zip(
            buyer_counts, (month, month - 2, 0), strict=True
        ):
            assert is_close(
                estimate,
                len(
                    {
                        customer_id
                        for order_month, customer_id in purchases
                        if window_start <= order_month <= month
                    }
                ),
            )


def least_squares_forecast(sales):
    start_date = min(day for day, _ in sales)
    end_date = max(day for day, _ in sales)
    num_days = (end_date - start_date).days + 1
    totals = np.bincount(
        [(day - start_date).days for day, _ in sales],
        [float(amount) for _, amount in sales],
    )
    design_matrix = np.array(
        [[day_index, *np.eye(7)[day_index % 7]] for day_index in range(num_days + 28)]
    )
    predicted = (
        design_matrix[num_days:] @ np.linalg.lstsq(design_matrix[:num_days], totals)[0]
    )
    return [
        (end_date + timedelta(horizon), horizon, pytest.approx(value, abs=1e-6))
        for horizon, value in enumerate(predicted, 1)
    ]


def test_revenue_forecast_matches_least_squares_fit(spark, sample_shop):
    orders = collect_sorted(
        Shop(spark, sample_shop).valid("orders"), "order_timestamp", "order_total"
    )
    expected = least_squares_forecast(
        [(ordered_at.date(), total) for ordered_at, total in orders]
    )
    assert collect_sorted(revenue_forecast(spark, sample_shop)) == expected


@pytest.mark.parametrize("days", [13, 14, 17, 400])
def test_forecast_zero_fills_missing_days_and_requires_two_weeks_of_history(
    spark, days
):
    amounts = [(0, 5), (0, 2), (3, 9), (days - 1, 4)]
    sales = [
        (date(1969, 12, 25) + timedelta(day), Decimal(amount))
        for day, amount in amounts
    ]
    forecast_df = forecast_daily_totals(
        make_df(spark, "day date, amount decimal(12,2)", sales),
        "day",
        "amount",
        weeks=4,
    )
    assert collect_sorted(forecast_df) == (
        least_squares_forecast(sales) if days >= 14 else []
    )


def assert_good_segments(points, segments):
    """Assert that clusters have nearly converged and are at least as tight as quantile bands. ``points`` must be in band order."""

    def inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    assert set(segments) == set(range(5))
    clusters = [points[segments == segment] for segment in range(5)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert inertia(clusters) <= inertia(np.array_split(points, 5)) + 1e-9


def test_customer_segments_outperform_revenue_bands_and_match_persisted_model(
    spark, lake, data_dir
):
    shop = Shop(spark, data_dir)
    columns = (
        "lifetime_revenue",
        "customer_id",
        "order_count",
        "recency_days",
        "segment",
    )
    buyers = collect_sorted(
        customer_segments(spark, data_dir, lake.root.path), *columns
    )

    as_of_date = max(collect_sorted(shop.valid("orders"), "order_timestamp"))[0].date()
    totals = query(data_dir, load_statements()["customer_lifetime_revenue"])[1]
    assert [buyer[:4] for buyer in buyers] == sorted(
        (revenue, customer_id, order_count, (as_of_date - last_order_at.date()).days)
        for customer_id, order_count, revenue, _, last_order_at, _ in totals
        if order_count
    )
    points = np.log1p(
        [
            [float(revenue), order_count, recency]
            for revenue, _, order_count, recency, _ in buyers
        ]
    )
    segments = np.array([buyer[4] for buyer in buyers])
    assert_good_segments(points, segments)

    model = np.array(
        [
            row[2:]
            for row in collect_sorted(
                lake.table("gold", "customer_segment_model").read()
            )
        ]
    ).reshape(5, 3, 3)
    scaled = (points - model[0, :, 0]) / model[0, :, 1]
    assert (
        ((scaled[:, None] - model[:, :, 2]) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).all()


@pytest.mark.parametrize(
    "values", [range(103), [0] * 400 + list(range(1, 60))], ids=["even", "mostly equal"]
)
def test_segmentation_handles_optimal_or_identical_initial_bands(spark, values):
    df = make_df(spark, "id int, value int", enumerate(values))
    model = fit_segmentation(
        df, {"value": col("value"), "constant": lit(0.1)}, 5, bands=asc("value", "id")
    )
    assignments = np.array(collect_sorted(model.assign(df, "segment")))
    assert_good_segments(assignments[:, 1:2].astype(float), assignments[:, 2])


def test_distinct_points_get_separate_segments_when_fewer_than_k(spark):
    df = make_df(spark, "id int, value int", enumerate([1, 1, 1, 7]))
    model = fit_segmentation(df, {"value": col("value")}, 5, bands=asc("value", "id"))
    segments = collect_sorted(
        model.assign(df, "segment").select("segment", "value").distinct()
    )
    assert len(segments) == len(dict(segments)) == 2


@pytest.mark.parametrize(
    "job",
    [
        approx_amount_quantiles,
        approx_hot_keys,
        approx_monthly_buyers,
        revenue_forecast,
        customer_segments,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = Random(5).sample(range(200), 200)
    links = [(node, link) for link in range(199) for node in chain[link : link + 2]]
    df = make_df(
        spark,
        "node int, value int",
        [*links, (500, None), (501, None), (502, 900), (503, 900)],
    )
    other_components = [(500, 500, 1), (501, 501, 1), (502, 502, 2), (503, 502, 2)]
    assert (
        collect_sorted(cluster_by_shared_values(df, "node", "value"))
        == [(node, 0, 200) for node in range(200)] + other_components
    )
