"""Forecast daily totals by least squares, with a linear trend and one intercept per weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    inline,
    struct,
    unix_date,
)

from cupel.functions import column, quote

MIN_DAYS = 14


def forecast_daily_totals(
    df: DataFrame, date_col: str, amount_col: str, weeks: int
) -> DataFrame:
    """Return ``forecast_date``, ``days_ahead`` and ``prediction`` for each day in the ``weeks`` after the last date.

    The fit covers every day from the first date to the last, treating days without rows as 0. The result is
    empty if the range is shorter than ``MIN_DAYS``.

    The fit has a closed form: each weekday's line passes through that weekday's mean, and the shared
    slope pools the weekday covariances. Missing days add nothing to the sums, and their contribution to
    the variance is derived from the date range, so one global aggregation over the input is enough.
    """
    amounts_df = df.select(
        unix_date(quote(date_col)).alias("day"), column(amount_col).alias("amount")
    )
    weekday_stats_df = (
        _aggregate_by_weekday(amounts_df)
        .filter(expr("end_day - start_day + 1") >= MIN_DAYS)
        .selectExpr(
            "end_day",
            "start_day + pmod(weekday - start_day, 7) AS first_day",
            "end_day - pmod(end_day - weekday, 7) AS last_day",
            "(last_day - first_day) / 7 + 1 AS days",
            "(first_day + last_day) / 2 AS mean_day",
            "double(total) / days AS mean_total",
            "double(2 * moment - (first_day + last_day) * total) / 2 AS covariance",
            "7 * 7 * days * (days * days - 1) / 12 AS variance",
        )
    )
    model_df = weekday_stats_df.agg(
        expr("sum(covariance) / sum(variance) AS slope"),
        collect_list(struct("end_day", "last_day", "mean_day", "mean_total")).alias(
            "seven_weekdays"
        ),
    )
    forecast_days = expr(f"sequence(last_day + 7, last_day + {7 * weeks}, 7)")
    return (
        model_df.select("slope", inline("seven_weekdays"))
        .withColumn("day", explode(forecast_days))
        .selectExpr(
            "date_from_unix_date(day) AS forecast_date",
            "day - end_day AS days_ahead",
            "mean_total + slope * (day - mean_day) AS prediction",
        )
    )


def _aggregate_by_weekday(amounts_df: DataFrame) -> DataFrame:
    """Return exactly seven rows, one per weekday, with the regression sums and the overall first and last day."""

    def build_weekday_sums(weekday: int) -> Column:
        return expr(f"""struct(
            {weekday} AS weekday,
            zeroifnull(sum(amount) FILTER (WHERE pmod(day, 7) = {weekday})) AS total,
            zeroifnull(sum(day * amount) FILTER (WHERE pmod(day, 7) = {weekday})) AS moment
        )""")

    aggregated_df = amounts_df.agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        array(*map(build_weekday_sums, range(7))).alias("sums"),
    )
    return aggregated_df.select("start_day", "end_day", inline("sums"))
