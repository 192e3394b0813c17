"""Trial balance, amount quantiles, distinct counts and outlier detection for the stored ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.functions.dates import fiscal_year
from tallybarn.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, total
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.ordered import exact_median

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_trial_balance(stored_postings: DataFrame) -> DataFrame:
    """Compute the opening balance, movement and closing balance per general ledger account and month.

    Each account has a row for every month from its first posting to the ledger's last month, even without activity.
    Postings are pre-aggregated, so a window partition holds one row per month regardless of posting volume.
    """
    gl_postings = stored_postings.filter("ledger = 'GL'").withColumn(
        "month", F.trunc("txn_date", "month")
    )
    account_window = Window.partitionBy("tenant", "acc_id").orderBy("month")
    last_month = gl_postings.agg(F.max("month")).scalar()
    has_postings = F.col("month_start") == F.col("month")
    movement = F.when(has_postings, F.col("movement")).otherwise(0)
    return (
        gl_postings.groupBy("tenant", "acc_id", "month")
        .agg(
            F.count("*").alias("postings"),
            total("amount", MONEY_TOTAL_TYPE).alias("movement"),
        )
        .withColumns(
            {
                "closing": F.sum("movement").over(account_window),
                "until": F.add_months(F.lead("month").over(account_window), -1),
            }
        )
        .withColumn("until", F.coalesce("until", last_month))
        .withColumn(
            "month_start",
            F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))),
        )
        .select(
            "tenant",
            "acc_id",
            "month_start",
            F.when(has_postings, F.col("postings")).otherwise(0).alias("postings"),
            (F.col("closing") - movement)
            .cast(MONEY_TOTAL_TYPE)
            .alias("opening_balance"),
            movement.alias("movement"),
            F.col("closing").cast(MONEY_TOTAL_TYPE).alias("closing_balance"),
        )
    )


def compute_amount_quantiles(
    stored_postings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of absolute amounts per account and fiscal year.

    Each quantile is a value observed in the group, with a relative rank error of at most 1/``accuracy``.
    """
    pl_postings = stored_postings.filter(
        "ledger = 'PL' AND amount IS NOT NULL"
    ).withColumn("size", F.abs("amount"))
    account_stats = pl_postings.groupBy(
        "acc_id", fiscal_year("txn_date").alias("fiscal_year")
    ).agg(
        F.count("*").alias("postings"),
        F.max("size").alias("largest"),
        F.percentile_approx(
            F.col("size").cast("double"), list(QUANTILES.values()), accuracy
        ).alias("found"),
    )
    # Cap at the exact maximum: the sketch stores doubles, which can round very large amounts up.
    quantiles = [
        F.least(F.get("found", position).try_cast(MONEY_TYPE), "largest").alias(name)
        for position, name in enumerate(QUANTILES)
    ]
    return account_stats.select("acc_id", "fiscal_year", "postings", *quantiles)


def estimate_active_parties(
    stored_postings: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct parties and transactions per tenant and month, and parties over the trailing 12 months.

    The trailing count merges the monthly HyperLogLog sketches, so postings are scanned once. The standard
    error is 1.04 / sqrt(2^``sketch_bits``), 0.8 percent by default.
    """

    def estimate_distinct(sketch: Column | str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))

    # HLL sketches ignore empty strings, so prefix every id with a character.
    sketches = {
        name: F.hll_sketch_agg(F.concat(F.lit("#"), name), sketch_bits)
        for name in ("party_id", "txn_id")
    }
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing_year_window = (
        Window.partitionBy("tenant").orderBy(month_index).rangeBetween(-11, 0)
    )
    return (
        stored_postings.filter("ledger = 'GL'")
        .groupBy("tenant", F.trunc("txn_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("postings"),
            sketches["party_id"].alias("party_sketch"),
            estimate_distinct(sketches["txn_id"]).alias("txns"),
        )
        .select(
            "tenant",
            "month_start",
            "postings",
            estimate_distinct("party_sketch").alias("parties"),
            "txns",
            estimate_distinct(
                F.hll_union_agg("party_sketch").over(trailing_year_window)
            ).alias("parties_12m"),
        )
    )


def find_outlier_postings(
    stored_postings: DataFrame, min_postings: int = 20, threshold: int = 10
) -> DataFrame:
    """Return postings whose absolute amount is more than ``threshold`` MADs above their account's median.

    The median and the median absolute deviation (MAD) are both exact. Accounts with fewer than
    ``min_postings`` non-zero postings, or with a MAD of zero, are skipped.
    """
    pl_postings = stored_postings.filter("ledger = 'PL' AND amount <> 0").withColumn(
        "size", F.abs("amount")
    )
    amount_counts = materialize(pl_postings.groupBy("acc_id", "size").count())
    medians = materialize(
        exact_median(amount_counts, ["acc_id"], "size", "count")
        .filter(F.col("observations") >= min_postings)
        .selectExpr("acc_id", "median AS median_size")
    )
    deviations = join_dimension(amount_counts, medians, ["acc_id"], "inner").withColumn(
        "deviation", F.expr("abs(size - median_size)")
    )
    account_stats = (
        exact_median(deviations, ["acc_id", "median_size"], "deviation", "count")
        .filter("median > 0")
        .selectExpr("acc_id", "median_size", "median AS spread")
    )
    return (
        join_dimension(pl_postings, materialize(account_stats), ["acc_id"], "inner")
        .filter(F.col("size") > F.col("median_size") + F.col("spread") * threshold)
        .selectExpr(
            "row_id",
            "acc_id",
            "txn_date",
            "amount",
            "double(median_size) AS median_size",
            "double(spread) AS spread",
            "double(size - median_size) / double(spread) AS score",
        )
    )
