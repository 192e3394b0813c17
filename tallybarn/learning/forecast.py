"""Monthly forecast for next year's draft budget per location and profit type, as level * seasonality * trend.

A single location's history is too sparse and noisy to estimate seasonality or growth. Both are therefore
a weighted average of the series' own estimate and the pooled estimate for its profit type across all
locations, with more weight on its own as its posting count grows. The level is the median of the
deseasonalized, detrended monthly values, which makes it robust to a single outlier posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.functions.dates import FIRST_FISCAL_MONTH
from tallybarn.functions.money import null_to_zero, total
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize

SERIES_KEY = ("location_name", "profit_type")
# Lower bound on the combined seasonality and trend factor, relative to an average month.
_MIN_FACTOR = 0.05


def forecast_year(
    postings: DataFrame, first_year: int, target_year: int, credibility: int = 3000
) -> DataFrame:
    """Return twelve rows per series with the target year's ``forecast``, ``actual`` and ``last_year`` values.

    Training uses fiscal years from ``first_year`` up to but excluding ``target_year``. A series with
    ``credibility`` postings in that period weights its own estimates and the pooled estimates equally.
    """
    years = target_year - first_year
    if years < 1:
        raise ValueError(
            f"there is no fiscal year from {first_year} before {target_year} to learn from"
        )
    training_months = 12 * years
    # Zero-based month index, starting at the first month of the first fiscal year.
    month_no = (F.col("fiscal_year") - first_year) * 12 + F.pmod(
        F.month("txn_date") - FIRST_FISCAL_MONTH, 12
    )
    monthly = materialize(
        postings.filter(F.col("fiscal_year").between(first_year, target_year))
        .groupBy(*SERIES_KEY, month_no.alias("month_no"))
        .agg(total("amount_display").alias("amount"), F.count("*").alias("postings"))
    )
    amounts = F.map_from_entries(F.collect_list(F.struct("month_no", "amount")))
    training_postings = F.sum(
        F.when(F.col("month_no") < training_months, F.col("postings"))
    )
    series = monthly.groupBy(*SERIES_KEY).agg(
        amounts.alias("amounts"),
        _fit_seasonality_and_trend(years).alias("own"),
        (training_postings / (training_postings + credibility)).alias("trust"),
    )
    pooled = monthly.groupBy("profit_type").agg(
        _fit_seasonality_and_trend(years).alias("pooled")
    )

    def get_amount(month: Column) -> Column:
        return null_to_zero(F.try_element_at("amounts", month))

    def compute_factor(month: Column) -> Column:
        seasonality = _blend_with_pooled(
            *(F.get(f"{source}.seasons", month % 12) for source in ("own", "pooled")),
            neutral=1.0,
        )
        growth = _blend_with_pooled(
            F.col("own.growth"), F.col("pooled.growth"), neutral=0.0
        )
        return F.greatest(
            seasonality * (1 + growth * _centred_year(month, years)), F.lit(_MIN_FACTOR)
        )

    month_indices = F.sequence(F.lit(0), F.lit(training_months - 1))
    adjusted = F.array_sort(
        F.transform(
            month_indices, lambda month: get_amount(month) / compute_factor(month)
        )
    )
    level = (
        F.get("adjusted", training_months // 2 - 1)
        + F.get("adjusted", training_months // 2)
    ) / 2
    month = F.col("month_no")
    return (
        join_dimension(
            series.filter("trust IS NOT NULL"), pooled, ["profit_type"], "inner"
        )
        .withColumn("adjusted", adjusted)
        .withColumn(
            "month_no",
            F.explode(F.sequence(F.lit(training_months), F.lit(training_months + 11))),
        )
        .select(
            *SERIES_KEY,
            F.add_months(
                F.make_date(F.lit(first_year - 1), F.lit(FIRST_FISCAL_MONTH), F.lit(1)),
                month,
            ).alias("month_start"),
            get_amount(month).alias("actual"),
            get_amount(month - 12).alias("last_year"),
            (level * compute_factor(month)).alias("forecast"),
        )
    )


def _centred_year(month_no: Column, years: int) -> Column:
    return F.floor(month_no / 12) - (years - 1) / 2


def _fit_seasonality_and_trend(years: int) -> Column:
    """Aggregate training volume into twelve seasonal indices with mean 1 (``seasons``) and annual ``growth``.

    Growth is the least-squares slope of annual volume, as a fraction of the mean annual volume.
    All sums are exact, so the result does not depend on row order.
    """
    month_no = F.col("month_no")
    volume = F.when(month_no < 12 * years, F.abs("amount"))

    def share_of_volume(amount: Column) -> Column:
        return F.try_divide(
            null_to_zero(F.sum(amount)).cast("double"), F.sum(volume).cast("double")
        )

    seasonal_indices = F.array(
        *[
            share_of_volume(F.when(month_no % 12 == month, volume)) * 12
            for month in range(12)
        ]
    )
    mean_year = (
        share_of_volume(volume * F.floor(month_no / 12).cast("smallint"))
        - (years - 1) / 2
    )
    growth = F.try_divide(mean_year, F.lit((years**2 - 1) / 12))
    return F.struct(seasonal_indices.alias("seasons"), growth.alias("growth"))


def _blend_with_pooled(
    series_estimate: Column, pooled_estimate: Column, neutral: float
) -> Column:
    return F.coalesce(
        F.col("trust") * series_estimate + (1 - F.col("trust")) * pooled_estimate,
        pooled_estimate,
        F.lit(neutral),
    )


def compute_backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the seasonal naive (last year) baseline."""
    return forecasts.selectExpr(
        "count(*) AS months",
        "sum(abs(forecast - actual)) AS forecast_error",
        "double(sum(abs(last_year - actual))) AS last_year_error",
    )
