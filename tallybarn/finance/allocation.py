"""Allocate postings at mixed cattle sites to their cow-calf (CC) and feedlot (HD) businesses.

Original postings are preserved. Each gets additional *legs* that transfer its amounts to the two businesses
and offset them at the site. A posting's added legs sum to zero and can be traced back to it by ``row_id``.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.finance.ledger import ORIGINAL
from tallybarn.functions.money import CONVERTED_TYPE, SHARE_TYPE, amounts_match, total
from tallybarn.functions.text import contains_word, to_number
from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.rules import Rules
from tallybarn.sources.sheets import get_cell_by_header

FEEDLOT, COW_CALF = "feedlot", "cowcalf"
# Class-name keyword, location-name suffix and pillar for each business.
CLASS_KEYWORDS = {FEEDLOT: "feedlot", COW_CALF: "cow/calf"}
SUFFIXES = {FEEDLOT: " (HD)", COW_CALF: " (CC)"}
PILLARS = {FEEDLOT: "Cattle-Feedlot", COW_CALF: "Cattle-CowCalf"}
# Converts cow-calf head counts to head-days, the feedlot unit; cow-calf herds stay on site all year.
DAYS_PER_YEAR = 365
AMOUNT_COLUMNS = ("amount", "amount_adj", "amount_cad", "amount_display")
REPORTED_COLUMNS = (
    "row_id",
    "leg",
    "record_type",
    "classification_source",
    "tenant",
    "txn_date",
    "fiscal_year",
    "month_name",
    "location_name",
    "pillar",
    "acc_id",
    "memo",
    *AMOUNT_COLUMNS,
)


def mixed_sites(rule_table: DataFrame) -> DataFrame:
    """Return each mixed ``site`` with the ``base_name`` of its two target locations."""
    rules_by_site = rule_table.filter("rule_set = 'mixed_site'").groupBy(
        F.col("match_text").alias("site")
    )
    return rules_by_site.agg(F.min_by("outcome", "rule_no").alias("base_name"))


def parse_class_label(class_name: str = "class_name") -> Column:
    """Return the business named in a posting's class, or null if none matches. Feedlot takes precedence."""
    return F.coalesce(
        *[
            F.when(contains_word(class_name, keyword), label)
            for label, keyword in CLASS_KEYWORDS.items()
        ]
    )


def _target_location(business: str) -> Column:
    return F.concat("base_name", F.lit(SUFFIXES[business]))


def find_latest_usable_month(
    herd_sheet: DataFrame, as_of: date, min_fill_ratio: Fraction = Fraction(1, 3)
) -> DataFrame:
    """Return a single row with the column header of the latest usable month in the twelve before ``as_of``.

    A month is usable when the fraction of rows with a numeric value for it exceeds ``min_fill_ratio``.
    """
    month_header = F.date_format(
        F.add_months(F.lit(as_of), -F.col("months_back")), "yyyy-MMM"
    )
    return (
        herd_sheet.withColumn("months_back", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("month", month_header)
        .groupBy("months_back", "month")
        .agg(
            F.count(to_number(get_cell_by_header(F.col("month")))).alias("filled"),
            F.count("*").alias("lines"),
        )
        .filter(
            F.col("filled") * min_fill_ratio.denominator
            > F.col("lines") * min_fill_ratio.numerator
        )
        .agg(F.min_by("month", "months_back").alias("inventory_month"))
    )


def compute_site_shares(
    sites: DataFrame, herd_sheet: DataFrame, inventory_month: str | None, rules: Rules
) -> DataFrame:
    """Compute each site's cow-calf and feedlot shares of head-days for one month of the herd sheet.

    Shares are null when either count is missing or negative, or both are zero.
    """
    month_header = F.lit(inventory_month).cast("string")
    herd_counts = herd_sheet.select(
        "line_no",
        rules["herd_location"]
        .map(get_cell_by_header("Location"))
        .alias("location_name"),
        to_number(get_cell_by_header(month_header)).alias("counted"),
    )
    site_locations = sites.withColumn(
        "location_name",
        F.explode(F.array(_target_location(COW_CALF), _target_location(FEEDLOT))),
    )
    count_aggs = {
        name: F.max(
            F.when(
                F.col("location_name") == _target_location(business), F.col("counted")
            )
        )
        for name, business in (("head", COW_CALF), ("head_days", FEEDLOT))
    }
    cow_calf_days = F.col("head") * DAYS_PER_YEAR
    cow_calf_share = F.round(
        F.try_divide(cow_calf_days, cow_calf_days + F.col("head_days")), 12
    )
    return (
        join_dimension(
            site_locations,
            keep_first(herd_counts, ["location_name"], ["line_no"]),
            ["location_name"],
        )
        .groupBy("site", "base_name")
        .agg(
            month_header.alias("inventory_month"),
            *[count.alias(name) for name, count in count_aggs.items()],
        )
        .withColumn(
            "cc_share",
            F.when(F.expr("head >= 0 AND head_days >= 0"), cow_calf_share).cast(
                SHARE_TYPE
            ),
        )
        .withColumn("hd_share", (1 - F.col("cc_share")).cast(SHARE_TYPE))
    )


def sites_without_shares(shares: DataFrame) -> DataFrame:
    """Return the sites with null shares, whose unlabelled postings remain unallocated."""
    return shares.filter("cc_share IS NULL")


def allocate(ledger: DataFrame, shares: DataFrame) -> DataFrame:
    """Return every posting as leg 0, plus allocation legs for mixed sites, in a single pass over the ledger.

    A posting whose class names a business gets two legs: a transfer to that business and an offset. Other
    postings get three: the cow-calf share, the feedlot share (the remainder, so rounding preserves the total)
    and an offset. Every leg retains the posting's other columns for drill-through to the source document.
    """
    leg = F.col("leg")
    has_label = F.isnotnull("label")
    added_leg_count = F.when(has_label, 2).when(F.isnotnull("cc_share"), 3).otherwise(0)
    legs = (
        join_dimension(
            ledger, shares.withColumnRenamed("site", "location_name"), ["location_name"]
        )
        .withColumn("label", F.when(F.isnotnull("base_name"), parse_class_label()))
        .withColumn("last_leg", added_leg_count)
        .withColumn("leg", F.explode(F.sequence(F.lit(0), "last_leg")))
    )

    def choose_by_leg(
        original: Column | str | None, offset: Column, allocated: Column
    ) -> Column:
        return (
            F.when(leg == 0, original)
            .when(leg == F.col("last_leg"), offset)
            .otherwise(allocated)
        )

    def choose_by_method(by_class: Column | str, by_share: Column | str) -> Column:
        return F.when(has_label, by_class).otherwise(by_share)

    def choose_by_business(cow_calf: Column | str, feedlot: Column | str) -> Column:
        return F.when(
            choose_by_method(F.col("label") == COW_CALF, leg == 1), cow_calf
        ).otherwise(feedlot)

    def compute_leg_amount(name: str) -> Column:
        full_amount = F.col(name).cast(CONVERTED_TYPE)
        cow_calf_amount = F.round(full_amount * F.col("cc_share"), 8)
        allocated = choose_by_method(
            full_amount,
            choose_by_business(cow_calf_amount, full_amount - cow_calf_amount),
        )
        return (
            choose_by_leg(full_amount, -full_amount, allocated)
            .cast(CONVERTED_TYPE)
            .alias(name)
        )

    percent = F.round(
        choose_by_business(F.col("cc_share"), F.col("hd_share")) * 100, 2
    ).cast("string")
    memo_prefix = choose_by_method(
        F.concat(F.lit("'"), "label", F.lit("' Class Redirect - ")),
        F.concat(F.lit("Split "), F.regexp_replace(percent, "0$", ""), F.lit("%-")),
    )
    record_type = choose_by_leg(
        F.col("record_type"),
        choose_by_method("CLASS_OFFSET", "SYNTHETIC_OFFSET"),
        choose_by_method("CLASS_DIRECT", "SYNTHETIC_SPLIT"),
    )
    location = F.col("location_name")
    pillar = F.col("pillar")
    output_columns = [
        "row_id",
        "leg",
        record_type.alias("record_type"),
        F.when(leg > 0, choose_by_method("CLASS_LABEL", "CATTLE_INVENTORY")).alias(
            "classification_source"
        ),
        "tenant",
        "txn_date",
        "fiscal_year",
        "month_name",
        choose_by_leg(
            location,
            location,
            choose_by_business(_target_location(COW_CALF), _target_location(FEEDLOT)),
        ).alias("location_name"),
        choose_by_leg(
            pillar, pillar, choose_by_business(PILLARS[COW_CALF], PILLARS[FEEDLOT])
        ).alias("pillar"),
        "acc_id",
        F.concat(choose_by_leg("", F.lit("Offset-"), memo_prefix), "memo").alias(
            "memo"
        ),
        *[compute_leg_amount(name) for name in AMOUNT_COLUMNS],
    ]
    return legs.select(
        *output_columns,
        *[f"`{name}`" for name in ledger.columns if name not in REPORTED_COLUMNS],
    )


def check_allocation_totals(allocated: DataFrame, sites: DataFrame) -> DataFrame:
    """Check that each site nets to zero and that its two businesses sum to its original total."""
    location_totals = allocated.groupBy("location_name").agg(
        total(F.when(F.col("record_type") == ORIGINAL, F.col("amount_display"))).alias(
            "original"
        ),
        total("amount_display").alias("net"),
    )
    site_locations = sites.select(
        "site",
        F.posexplode(
            F.array("site", _target_location(COW_CALF), _target_location(FEEDLOT))
        ).alias("role", "location_name"),
    )
    is_source, is_cow_calf, is_feedlot = (F.col("role") == role for role in range(3))
    site_totals = (
        join_dimension(site_locations, location_totals, ["location_name"])
        .groupBy("site")
        .agg(
            total(F.when(is_source, F.col("original"))).alias("original_total"),
            total(F.when(is_cow_calf, F.col("net"))).alias("cc_total"),
            total(F.when(is_feedlot, F.col("net"))).alias("hd_total"),
            total(F.when(is_source, F.col("net"))).alias("source_net"),
        )
    )
    passed = amounts_match(
        F.expr("cc_total + hd_total"), "original_total"
    ) & amounts_match("source_net", F.lit(0))
    return site_totals.withColumn("passed", passed)
