"""Finance jobs and reports. A job called with ``write=False`` runs its checks but publishes nothing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.accounting import fx, ledgers
from tallybarn.finance import (
    allocation,
    budget,
    commodities,
    coverage,
    ledger,
    position,
    segments,
    statement,
)
from tallybarn.operators.grain import split_keys
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.plans.books import Books
from tallybarn.plans.run import DashboardRun
from tallybarn.plans.yearly import YearlyTables
from tallybarn.settings import DEFAULT_SETTINGS, Settings

# Tables exported to segment managers, mapped to the amount column used for their totals.
EXPORTED_AMOUNTS = {
    "gold_ledger": "amount_display",
    "budget_vs_actual": "amount_cad",
    "income_statement": "amount_display",
}


def gold_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    write: bool = True,
) -> DataFrame:
    """Build the curated profit-and-loss ledger: fiscal calendar, locations, segments, reroutes and display signs.

    Publishes the ledger with all stored columns, along with the account table, the monthly actuals and an extract
    per segment family. Reports mixed exchange rates and unmapped locations. With an output directory, the ledger and
    actuals are rebuilt incrementally, only for fiscal years whose postings, rules or accounts have changed.
    """
    with DashboardRun(spark, source_dir, output_dir, settings, write) as run:
        if output_dir and write:
            run.yearly = YearlyTables.of_landed(run.warehouse, run.books)
        else:
            run.books.keep_all_stored_columns()
        postings_df = run.books.stored_postings
        rules = run.books.rules

        def publish_tables() -> None:
            run.publish("gold_ledger")
            run.side_by_side(
                lambda: run.export("gold_ledger"),
                lambda: run.publish("monthly_actuals"),
                lambda: run.publish("gold_accounts"),
            )

        run.side_by_side(
            publish_tables,
            lambda: run.report(
                "mixed_fx_rates",
                fx.get_ledger_rates(postings_df.filter("ledger = 'PL'")).filter(
                    "NOT is_single"
                ),
            ),
            lambda: run.report(
                "unknown_locations", ledger.unknown_locations(postings_df, rules)
            ),
        )
        return run.books.gold_ledger.select(*ledger.REPORTED_COLUMNS)


def gold_accounts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the account table with the commodity inferred from each account's name."""
    return DashboardRun(spark, source_dir, output_dir, DEFAULT_SETTINGS).publish(
        "gold_accounts"
    )


def monthly_actuals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the curated ledger's totals by location, account and fiscal month, for comparison with budgets.

    A rerun into the same output directory recomputes only the fiscal years whose postings, rules or accounts have
    changed, and scans only the files that contain them. An exchange rate change does not require reading any postings.
    """
    with DashboardRun(spark, source_dir, output_dir, settings) as run:
        if output_dir and not settings.allocate_cattle:
            run.yearly = YearlyTables.of_landed(run.warehouse, run.books)
        return run.publish("monthly_actuals")


def unit_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned sheet of location sizes, with each location's business segment."""
    return DashboardRun(spark, source_dir, output_dir, DEFAULT_SETTINGS).publish(
        "unit_table"
    )


def herd_shares(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each mixed site's cow-calf and feedlot shares, from the latest usable cattle inventory.

    Reports sites with no allocation shares.
    """
    return _publish_allocation_shares(
        DashboardRun(spark, source_dir, output_dir, settings)
    )


def _publish_allocation_shares(run: DashboardRun) -> DataFrame:
    shares_df = run.publish("herd_shares")
    run.report("sites_without_shares", allocation.sites_without_shares(shares_df))
    return shares_df


def allocated_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    write: bool = True,
) -> DataFrame:
    """Allocate mixed cattle sites' postings to cow-calf and feedlot by adding traceable rows that preserve totals.

    Publishes the allocation shares and the allocated ledger. Reports any site whose allocated amounts do not
    reconcile to its total, or whose residual balance is nonzero.
    """
    with DashboardRun(spark, source_dir, output_dir, settings, write) as run:
        shares_df, _ = run.side_by_side(
            lambda: _publish_allocation_shares(run), lambda: run.books.gold_ledger
        )
        allocated_df = run.publish("allocated_ledger")
        run.report(
            "allocation_failures",
            allocation.check_allocation_totals(allocated_df, shares_df).filter(
                "NOT passed"
            ),
        )
        return allocated_df.select(*allocation.REPORTED_COLUMNS)


def budget_vs_actual(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    write: bool = True,
) -> DataFrame:
    """Publish the union of monthly budgets and actuals, and an extract per segment family.

    Reports budget amounts with no mapped account, and locations present in only the budget or only the actuals.
    """
    with DashboardRun(spark, source_dir, output_dir, settings, write) as run:
        combined_df = run.publish("budget_vs_actual")
        budget_df, actuals_df = (
            combined_df.filter(F.col("data_type") == data_type)
            for data_type in ("Budget", "Actual")
        )
        run.side_by_side(
            lambda: run.export("budget_vs_actual"),
            lambda: run.report(
                "unmapped_budget", budget.find_unmapped_lines(budget_df)
            ),
            lambda: run.report(
                "budget_location_gaps", coverage.find_budget_gaps(budget_df, actuals_df)
            ),
        )
        return combined_df


def income_statement(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    write: bool = True,
) -> DataFrame:
    """Publish each location's monthly income statement, budget and actual, from gross margin to net income.

    Also publishes an extract per segment family, and reports locations that map to multiple pillars.
    """
    with DashboardRun(spark, source_dir, output_dir, settings, write) as run:
        statement_df = run.publish("income_statement")
        run.side_by_side(
            lambda: run.export("income_statement"),
            lambda: run.report(
                "locations_with_several_pillars",
                split_keys(statement_df, ["location_name"], ["pillar"]),
            ),
        )
        return statement_df


def segment_exports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the ledger, budget comparison and income statement to one directory per segment family.

    Returns each extract's row count and total, computed from the written output.
    """
    with DashboardRun(spark, source_dir, output_dir, settings) as run:
        run.books.budget_vs_actual = materialize(run.books.budget_vs_actual)
        extracts = run.side_by_side(
            *[partial(run.export, table) for table in EXPORTED_AMOUNTS]
        )
        return stack(
            segments.aggregate_family_totals(df, amount_col).select(
                F.lit(table).alias("dataset"), "*"
            )
            for (table, amount_col), df in zip(EXPORTED_AMOUNTS.items(), extracts)
        )


def ledger_revalue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply account-type signs to the stored ledgers and revalue them at the current exchange rate."""
    books = Books(spark, source_dir, settings)
    return ledgers.compute_revaluation(
        books.stored_postings, books.chart, settings.fx_rate
    )


def fx_dated_revaluation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare US results converted at a single spot rate with those converted at each posting date's rate."""
    books = Books(spark, source_dir, settings)
    revalued_df = ledgers.revalue(books.stored_postings, books.chart, settings.fx_rate)
    return fx.compare_spot_and_daily_rates(
        revalued_df, materialize(books.fx_rates), settings.fx_rate
    )


def unit_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each location's divisor for per-unit rates, rolling member ranches up to their parent."""
    return Books(spark, source_dir).unit_rollup


def budget_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert the yearly budget sheets and the legacy budget into monthly CAD lines with account IDs."""
    return Books(spark, source_dir, settings).budget_lines


def budget_commodities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify budget accounts by commodity, using the budget's naming conventions."""
    books = Books(spark, source_dir)
    return commodities.assign_budget_commodities(
        books.landed("budget_rows"), books.rules
    )


def budget_variance_ytd(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly and fiscal year-to-date budget variance per statement line and location."""
    return statement.compute_ytd_variance(
        materialize(Books(spark, source_dir, settings).income_statement)
    )


def allocated_income_statement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each business segment's yearly income statement before and after the cattle allocation."""
    books = Books(spark, source_dir, settings)
    return statement.compute_allocation_effect(
        books.allocated_ledger, books.dim_account, settings.first_fiscal_year
    )


def commodity_margins(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each location's commodities by yearly gross margin and compute the margin per unit of land or herd."""
    books = Books(spark, source_dir, settings)
    return commodities.compute_gross_margins(
        books.gold_ledger, books.gold_accounts, books.unit_rollup
    )


def hierarchy_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the curated ledger to every level of the ragged account hierarchy, for drill-down."""
    books = Books(spark, source_dir, settings)
    return ledger.roll_up_account_hierarchy(
        books.gold_ledger, books.dim_account, books.account_classes, books.account_paths
    )


def balance_sheet(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each tenant's month-end balance sheet: assets, liabilities, equity and any imbalance."""
    books = Books(spark, source_dir, settings)
    return position.build_balance_sheet(
        books.stored_postings, books.dim_account, settings.fx_rate
    )


def cash_flow_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each tenant's monthly net income to cash through working capital, investing and financing flows."""
    books = Books(spark, source_dir)
    return position.build_cash_flow_statement(books.stored_postings, books.chart)


def month_end_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each party's month-end payables and receivables aging from the general ledger."""
    books = Books(spark, source_dir)
    return position.compute_aged_balances(books.stored_postings, books.chart)
