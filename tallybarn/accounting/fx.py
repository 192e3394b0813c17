"""Select daily exchange rates from ranked providers and measure their effect on financial results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.accounting.tenants import is_usd_tenant
from tallybarn.functions.dates import utc_date
from tallybarn.functions.money import (
    CONVERTED_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    rate,
    total,
)
from tallybarn.operators.dedupe import keep_first, keep_last
from tallybarn.operators.joins import join_dimension

REPORTING_PAIR = "USDCAD"
STORED_SOURCE = "stored"
# Exclusive bounds for a valid quote; anything outside them is treated as a provider error.
PLAUSIBLE_RATE_RANGE = (Decimal("0.5"), Decimal("3.0"))


def provider_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per pair, provider and UTC day (``rate_date``), flagged ``acceptable`` if in range."""
    latest_quotes = keep_last(
        quotes.withColumn("rate_date", utc_date("quoted_at")),
        ["pair", "rate_date", "provider"],
        ["quoted_at", "rate", -F.col("provider_rank").cast("long")],
    )
    lower_bound, upper_bound = PLAUSIBLE_RATE_RANGE
    is_in_range = (F.col("rate") > F.lit(lower_bound)) & (
        F.col("rate") < F.lit(upper_bound)
    )
    return latest_quotes.withColumn("acceptable", F.coalesce(is_in_range, F.lit(False)))


def get_rejected_quotes(flagged_quotes: DataFrame) -> DataFrame:
    """Return the daily provider quotes that failed validation."""
    return flagged_quotes.filter("NOT acceptable").drop("acceptable")


def get_latest_valid_rates(flagged_quotes: DataFrame) -> DataFrame:
    """Return the latest valid preferred quote for each currency pair, with its timestamp and provider."""
    valid_quotes = (
        _select_preferred_quotes(flagged_quotes)
        .filter("acceptable")
        .selectExpr("pair", "rate", "quoted_at", "provider AS source")
    )
    return keep_last(valid_quotes, ["pair"], ["quoted_at"])


def build_daily_rates(flagged_quotes: DataFrame, opening_rate: Decimal) -> DataFrame:
    """Build a daily rate series for each currency pair, from its first quote to its last.

    Each day uses the best-ranked acceptable quote, or forward-fills the previous day's rate. The reporting pair
    uses ``opening_rate`` until its first acceptable quote. Window partitions hold at most one row per day.
    """
    date_window = Window.partitionBy("pair").orderBy("rate_date")
    forward_filled_rate = F.last(
        F.when(F.col("acceptable"), F.col("rate")), ignorenulls=True
    ).over(date_window)
    fallback_rate = F.when(F.col("pair") == REPORTING_PAIR, rate(opening_rate))
    valid_to = F.coalesce(
        F.date_sub(F.lead("rate_date").over(date_window), 1), "rate_date"
    )
    has_same_day_quote = F.col("acceptable") & (F.col("day") == F.col("rate_date"))
    return (
        _select_preferred_quotes(flagged_quotes)
        .withColumns(
            {
                "rate": F.coalesce(forward_filled_rate, fallback_rate),
                "holds_until": valid_to,
            }
        )
        .withColumn("day", F.explode(F.sequence("rate_date", "holds_until")))
        .select(
            "pair",
            F.col("day").alias("rate_date"),
            "rate",
            F.when(has_same_day_quote, F.col("provider"))
            .otherwise(STORED_SOURCE)
            .alias("rate_source"),
        )
    )


def _select_preferred_quotes(flagged_quotes: DataFrame) -> DataFrame:
    return keep_first(
        flagged_quotes,
        ["pair", "rate_date"],
        [~F.col("acceptable"), "provider_rank", "provider"],
    )


def get_spot_rate(rates: DataFrame, as_of: date, fallback: Decimal) -> DataFrame:
    """Return one row with the reporting pair's latest rate on or before ``as_of``, or ``fallback`` if there is none."""
    rates_to_date = rates.filter(
        (F.col("pair") == REPORTING_PAIR) & (F.col("rate_date") <= as_of)
    )
    return rates_to_date.agg(
        F.lit(as_of).alias("as_of"),
        F.max("rate_date").alias("rate_date"),
        F.coalesce(F.max_by("rate", "rate_date"), rate(fallback)).alias("rate"),
        F.coalesce(F.max_by("rate_source", "rate_date"), F.lit(STORED_SOURCE)).alias(
            "rate_source"
        ),
    )


def get_ledger_rates(stored_ledger: DataFrame) -> DataFrame:
    """Return the exchange rates used in each stored ledger; ``is_single`` is true if the ledger uses only one."""
    rate_usage = stored_ledger.groupBy("ledger", "fx_rate").agg(
        F.count("*").alias("postings"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    return rate_usage.withColumn(
        "is_single", F.count("*").over(Window.partitionBy("ledger")) == 1
    )


def compare_spot_and_daily_rates(
    revalued_ledger: DataFrame, rates: DataFrame, opening_rate: Decimal
) -> DataFrame:
    """Compare US tenants' monthly P&L converted at the spot rate and at each posting's transaction-date rate.

    Postings are pre-aggregated by day. Since ``rates`` has no gaps, the as-of join reduces to an equi-join with
    the join key capped at the last rate date.
    """
    rates = rates.filter(F.col("pair") == REPORTING_PAIR).select("rate_date", "rate")
    daily_totals = (
        revalued_ledger.filter((F.col("ledger") == "PL") & is_usd_tenant())
        .groupBy("tenant", "txn_date")
        .agg(
            F.count("*").alias("postings"),
            # Limit the precision so that multiplying by a rate preserves all eight decimal places.
            total("amount_adj", "decimal(25,2)").alias("amount_usd"),
            total("amount_cad").alias("cad_at_spot"),
        )
        .withColumn(
            "rate_date", F.least("txn_date", rates.agg(F.max("rate_date")).scalar())
        )
    )
    monthly_totals = (
        join_dimension(daily_totals, rates, ["rate_date"])
        .groupBy("tenant", F.trunc("txn_date", "month").alias("month_start"))
        .agg(
            F.sum("postings").alias("postings"),
            total("amount_usd", MONEY_TOTAL_TYPE).alias("amount_usd"),
            total("cad_at_spot").alias("cad_at_spot"),
            total(F.col("amount_usd") * F.coalesce("rate", rate(opening_rate))).alias(
                "cad_at_date"
            ),
        )
    )
    return monthly_totals.withColumn(
        "fx_effect", F.expr("cad_at_spot - cad_at_date").cast(CONVERTED_TOTAL_TYPE)
    )
