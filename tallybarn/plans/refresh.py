"""Pipeline runs that refresh all dashboard (gold layer) tables."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn import __version__
from tallybarn.accounting.fx import get_ledger_rates
from tallybarn.accounting.ledgers import merged_to_landed_schema
from tallybarn.finance.allocation import check_allocation_totals
from tallybarn.functions.money import CONVERTED_TOTAL_TYPE, rate, total
from tallybarn.operators.changes import stable_fingerprint
from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.merge import stack
from tallybarn.plans import gates
from tallybarn.plans.accounting import accounting_ingest_run
from tallybarn.plans.books import Books
from tallybarn.plans.load import LEDGER_TABLES, MERGED_LEDGERS_TABLE, AccountingLoad
from tallybarn.plans.quality import summary_grains
from tallybarn.plans.run import DashboardRun
from tallybarn.plans.silver import MANUAL_INPUTS, SILVER_INPUTS, SilverBooks
from tallybarn.plans.timekeeping import time_ingest_run
from tallybarn.plans.yearly import YearlyTables, read_lineage_by_year
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.tables import compute_fingerprints
from tallybarn.sources.warehouse import Warehouse, log_findings

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "ledger_postings",
    "txn_documents",
    "entity_pages",
    "timesheet_pulls",
    "budget_rows",
    "setup_lists",
    "account_tree",
    "business_rules",
    "input_sheets",
)
_ACCOUNT_INPUTS = ("setup_lists", "account_tree", "dim_account", "business_rules")
_HOURS_INPUTS = (
    "timesheet_pulls",
    "entity_pages",
    "timesheets",
    "time_users",
    "jobcodes",
    "time_groups",
    "input_sheets",
    "business_rules",
)
# Tables independent of the as-of date, exchange rate and ledgers, mapped to their landed or silver inputs.
UNDATED_TABLES = {
    "unit_table": ("input_sheets", "business_rules"),
    "gold_accounts": _ACCOUNT_INPUTS,
    "labour_hours": _HOURS_INPUTS,
    "hours_period_summary": _HOURS_INPUTS,
}
# Maps each dashboard table to the amount column summed for its total, if any.
DASHBOARD_TABLES = {
    "gold_accounts": None,
    "gold_ledger": "amount_display",
    "allocated_ledger": "amount_display",
    "monthly_actuals": "amount_cad",
    "budget_vs_actual": "amount_cad",
    "income_statement": "amount_display",
    "unit_table": None,
    "payroll_cost": "amount_display",
    "pay_period_dimension": None,
    "labour_hours": None,
    "workforce_summary": None,
    "bank_activity": "amount",
}


def gold_refresh_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    block: bool = False,
) -> DataFrame:
    """Refresh all dashboard tables in dependency order and return each table's row count and total as read back.

    All tables are published atomically. Each records a fingerprint of its input files and settings and is rebuilt
    only when that changes, including when resuming an interrupted run. The ledgers and actuals are rebuilt only for
    fiscal years whose postings, rules or accounts changed. With ``block``, failing tables are blocked from
    publishing as in :func:`guarded_publish_run` and omitted from the result.
    """
    run = _create_landing_run(spark, source_dir, output_dir, settings)
    return _compute_table_totals(run.books, _refresh_dashboards(run, block))


def guarded_publish_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the dashboard tables, blocking any that fail a check along with their downstream tables.

    Follows write-audit-publish: tables are staged and published only after all checks are evaluated, so a blocked
    table keeps its previous version. Failing values are written to ``findings/failed_<check>``. Returns each table's
    publish status.
    """
    run = _create_landing_run(spark, source_dir, output_dir, settings)

    def build_publish_status(table: str, failed_checks: list[str]) -> DataFrame:
        return getattr(run.books, table).agg(
            F.lit(table).alias("table_name"),
            F.lit(not failed_checks).alias("published"),
            F.lit(",".join(failed_checks) or None).cast("string").alias("blocked_by"),
            F.when(F.lit(not failed_checks), F.count("*")).alias("row_count"),
        )

    return stack(
        build_publish_status(table, failed_checks)
        for table, failed_checks in _refresh_dashboards(run, block=True).items()
    )


def daily_close_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    block: bool = False,
) -> DataFrame:
    """Select the day's exchange rate, merge the day's reports into the ledgers, and refresh the dashboards.

    Returns the same summary as :func:`gold_refresh_run`, based on the merged ledgers, and resumes and blocks in the
    same way. A new rate rewrites no postings, and a new report rewrites only the postings in its fiscal year.
    """
    input_fingerprints = compute_fingerprints(spark, source_dir, INPUT_TABLES)
    load = AccountingLoad(spark, source_dir, output_dir, settings)
    with load.warehouse.together():
        load.adopt_spot_rate()
        load.merged_ledgers()
    run = DashboardRun(spark, source_dir, load.warehouse.root, load.books.settings)
    run.books.stored_postings = merged_to_landed_schema(
        run.warehouse.read(MERGED_LEDGERS_TABLE)
    )
    run.yearly = YearlyTables(
        run.warehouse,
        run.books,
        read_lineage_by_year(run.warehouse, MERGED_LEDGERS_TABLE),
    )
    _track_inputs(
        run, input_fingerprints | _read_lineages(run.warehouse, [MERGED_LEDGERS_TABLE])
    )
    return _compute_table_totals(run.books, _refresh_dashboards(run, block))


def full_reload_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    block: bool = False,
    dashboards_only: bool = False,
) -> DataFrame:
    """Reload every silver table from the landed files and build the dashboards from those tables.

    Use this to propagate edits in historical quarters to the dashboards. Returns each dashboard table's row count
    and total per fiscal year, and the exchange rate used.

    Args:
        block: Block failing tables as in :func:`guarded_publish_run` and omit them from the result.
        dashboards_only: Skip ingestion and use the already published silver tables and exchange rate.
    """
    warehouse = Warehouse(spark, output_dir)
    if not dashboards_only:
        ingest_jobs = (accounting_ingest_run, time_ingest_run)
        run_concurrently(
            spark,
            *[
                partial(job, spark, source_dir, warehouse.root, settings)
                for job in ingest_jobs
            ],
        )
    spot_settings = dataclasses.replace(
        settings, fx_rate=warehouse.read("fx_spot").first().rate
    )
    run = DashboardRun(spark, source_dir, warehouse.root, spot_settings)
    run.books = SilverBooks(warehouse, source_dir, spot_settings)
    input_fingerprints = compute_fingerprints(
        spark, source_dir, MANUAL_INPUTS
    ) | _read_lineages(warehouse, SILVER_INPUTS)
    run.yearly = YearlyTables(
        run.warehouse, run.books, read_lineage_by_year(warehouse, LEDGER_TABLES["PL"])
    )
    _track_inputs(run, input_fingerprints)

    def summarize_by_year(table: str) -> DataFrame:
        df = getattr(run.books, table)
        year = (
            F.col("fiscal_year")
            if "fiscal_year" in df.columns
            else F.lit(None).cast("int")
        )
        return df.groupBy(
            F.lit(table).alias("table_name"), year.alias("fiscal_year")
        ).agg(*_summary_aggregates(table))

    published = [
        table
        for table, failed_checks in _refresh_dashboards(run, block).items()
        if not failed_checks
    ]
    return stack(map(summarize_by_year, published)).withColumn(
        "fx_rate", rate(spot_settings.fx_rate)
    )


def _create_landing_run(
    spark: SparkSession, source_dir: str, output_dir: str | None, settings: Settings
) -> DashboardRun:
    run = DashboardRun(spark, source_dir, output_dir, settings)
    input_fingerprints = compute_fingerprints(spark, source_dir, INPUT_TABLES)
    run.yearly = YearlyTables.of_landed(run.warehouse, run.books)
    _track_inputs(run, input_fingerprints)
    return run


def _read_lineages(warehouse: Warehouse, tables: Sequence[str]) -> dict[str, str]:
    return {table: str(sorted(warehouse.lineage(table).items())) for table in tables}


def _track_inputs(run: DashboardRun, input_fingerprints: Mapping[str, str]) -> None:
    """Configure the run to rebuild only stale tables, based on ``input_fingerprints`` and the settings."""
    settings = run.books.settings
    undated_settings = dataclasses.replace(settings, as_of=None, fx_rate=None)

    def compute_table_fingerprint(table: str) -> str:
        if table in UNDATED_TABLES:
            return stable_fingerprint(
                __version__,
                [input_fingerprints.get(name) for name in UNDATED_TABLES[table]],
                undated_settings,
            )
        return stable_fingerprint(__version__, input_fingerprints, settings)

    run.stamp_of = compute_table_fingerprint


def _refresh_dashboards(run: DashboardRun, block: bool) -> dict[str, list[str]]:
    """Publish the dashboard tables atomically and return the failed checks that blocked each table."""
    with run:
        _build_dashboard_tables(run)
        failures_by_check = gates.find_check_failures(run.books) if block else {}

        def report_failures(check: str) -> bool:
            return not run.report(f"failed_{check}", failures_by_check[check]).isEmpty()

        failed_checks = list(
            compress(
                failures_by_check,
                run.side_by_side(
                    *[partial(report_failures, check) for check in failures_by_check]
                ),
            )
        )
        get_blocking_checks = partial(
            gates.blocking, failed=failed_checks, settings=run.books.settings
        )
        for table in filter(get_blocking_checks, run.published):
            log.warning("%s is held back", table)
            run.warehouse.hold_back(table)
    return {table: sorted(get_blocking_checks(table)) for table in DASHBOARD_TABLES}


def _summary_aggregates(table: str) -> list[Column]:
    amount_column = DASHBOARD_TABLES[table]
    total_expr = (
        total(amount_column)
        if amount_column
        else F.lit(None).cast(CONVERTED_TOTAL_TYPE)
    )
    return [F.count("*").alias("row_count"), total_expr.alias("total")]


def _compute_table_totals(
    books: Books, failed_checks_by_table: dict[str, list[str]]
) -> DataFrame:
    return stack(
        getattr(books, table).agg(
            F.lit(table).alias("table_name"), *_summary_aggregates(table)
        )
        for table, failed_checks in failed_checks_by_table.items()
        if not failed_checks
    )


def _build_dashboard_tables(run: DashboardRun) -> None:
    books = run.books

    def publish(*tables: str) -> None:
        for table in tables:
            run.publish(table)

    def record_check(name: str, results: DataFrame, passed_column: str) -> None:
        log_findings(
            name, run.save(f"findings/{name}", results).filter(f"NOT {passed_column}")
        )

    def build_allocated_ledger() -> None:
        publish("allocated_ledger")
        record_check(
            "check_allocation",
            check_allocation_totals(books.allocated_ledger, books.mixed_sites),
            "passed",
        )

    def build_finance_tables() -> None:
        run.side_by_side(
            lambda: publish("gold_ledger"),
            lambda: publish("gold_accounts"),
            lambda: publish("herd_shares"),
        )
        run.side_by_side(
            build_allocated_ledger,
            lambda: publish("monthly_actuals", "budget_vs_actual", "income_statement"),
            lambda: publish("payroll_cost", "payroll_period_summary"),
        )

    publish("unit_table")
    run.side_by_side(
        build_finance_tables,
        lambda: publish("labour_hours", "hours_period_summary"),
        lambda: publish("bank_activity"),
        lambda: record_check(
            "check_single_fx", get_ledger_rates(books.stored_postings), "is_single"
        ),
    )
    run.side_by_side(
        lambda: publish("workforce_summary"),
        lambda: publish("pay_period_dimension"),
        lambda: record_check("check_grain", summary_grains(books), "passed"),
    )
