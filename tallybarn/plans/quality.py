"""Data quality checks. Each returns its findings and leaves the caller to decide whether to fail the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.accounting import controls, fx, loads
from tallybarn.banking import activity
from tallybarn.finance import allocation, budget, coverage, ledger
from tallybarn.finance.statement import STATEMENT_KEY
from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.grain import grain_summary
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.plans.books import Books
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources import fields
from tallybarn.sources.tables import read_table
from tallybarn.sources.warehouse import Warehouse, log_findings
from tallybarn.workforce import staff, timesheets
from tallybarn.workforce.labour import SUMMARY_GRAINS


def load_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write landed counts per tenant and source to the audit log, flagging missing sources and unreadable files."""
    books = Books(spark, source_dir)
    landed = [
        books.landed(name)
        for name in ("txn_documents", "setup_lists", "entity_pages", "report_files")
    ]
    audit = Warehouse(spark, output_dir).replace(
        "log/load_audit", loads.audit_landing(books.tenants, *landed)
    )
    log_findings("load_audit", audit.filter("is_missing OR unreadable > 0"))
    return audit


def undeclared_fields(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the fields and types in the landed pages and reports to detect schema drift.

    Values dropped by the declared schemas are written to ``findings/undeclared_values``, and unreadable bodies to
    ``findings/unreadable_bodies``.
    """
    warehouse = Warehouse(spark, output_dir)
    pages, reports = (
        read_table(spark, source_dir, name) for name in ("entity_pages", "report_files")
    )
    field_profile = materialize(fields.profile_body_fields(pages, reports))
    with warehouse.together():
        return run_concurrently(
            spark,
            lambda: warehouse.replace(
                "undeclared_fields", fields.build_field_report(field_profile)
            ),
            lambda: warehouse.report(
                "undeclared_values", fields.undeclared_values(field_profile)
            ),
            lambda: warehouse.report(
                "unreadable_bodies", fields.unreadable_bodies(field_profile)
            ),
        )[0]


def refresh_windows(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan the quarterly report slices to pull, and flag edits outside the incremental (light) load window."""
    books = Books(spark, source_dir, settings)
    return loads.build_quarter_slices(
        books.tenants, books.landed("txn_documents"), settings
    )


def check_single_fx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each stored ledger uses a single exchange rate, and show where multiple rates occur."""
    return fx.get_ledger_rates(read_table(spark, source_dir, "ledger_postings"))


def check_grain(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that descriptive columns do not change the grain of the income statement or the workforce summaries."""
    return summary_grains(Books(spark, source_dir, settings))


def summary_grains(books: Books) -> DataFrame:
    """Return the :func:`check_grain` results for the given ``books``."""
    statement, payroll, hours = books.tables(
        "income_statement", "payroll_period_summary", "hours_period_summary"
    )
    base_lines = statement.filter("NOT is_derived")
    checks = {
        "statement": grain_summary(
            base_lines, [*STATEMENT_KEY, "profit_type"], ["pillar"]
        )
    }
    for name, summary in (("payroll", payroll), ("hours", hours)):
        checks |= {
            f"{name}_{level}": grain_summary(summary, *grain)
            for level, grain in SUMMARY_GRAINS.items()
        }
    return stack(
        result.select(F.lit(name).alias("check_name"), "*")
        for name, result in checks.items()
    )


def check_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate item, user and job code records that would fan out fact rows in a plain join."""
    tables = (
        read_table(spark, source_dir, name)
        for name in ("entity_pages", "txn_documents", "timesheet_pulls")
    )
    return loads.measure_lookup_fanout(*tables)


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphan references to accounts, items, parties, farms, classes, terms, users and job codes."""
    books = Books(spark, source_dir)
    required_columns = [
        *timesheets.PULL_ENTRY_KEY,
        "page_id",
        "work_date",
        "user_id",
        "jobcode_id",
    ]
    entries = timesheets.surviving(
        timesheets.sightings(books.landed("timesheet_pulls").select(*required_columns))
    )
    return loads.find_orphan_references(
        books.landed("txn_documents"),
        entries,
        books.landed("entity_pages"),
        books.landed("setup_lists"),
    )


def ledger_rule_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the postings each curated ledger rule is applied to, to find unused and shadowed rules."""
    books = Books(spark, source_dir)
    return ledger.compute_rule_usage(
        books.stored_postings, books.rules, books.landed("business_rules")
    )


def check_allocation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check for each mixed cattle site that allocation preserved the total and cleared the source location."""
    books = Books(spark, source_dir, settings)
    return allocation.check_allocation_totals(books.allocated_ledger, books.herd_shares)


def location_coverage_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List locations present in one source but missing from another: rules, budget, actuals, units, payroll, hours."""
    books = Books(spark, source_dir, settings)
    payroll, hours, budget_lines = books.tables(
        "payroll_period_summary", "hours_period_summary", "budget_lines"
    )
    return stack(
        [
            coverage.find_ledger_gaps(
                ledger.unknown_locations(books.stored_postings, books.rules)
            ),
            coverage.find_budget_gaps(budget_lines, books.monthly_actuals),
            coverage.find_unit_gaps(
                {"payroll": payroll, "hours": hours}, books.unit_rollup, books.rules
            ),
        ]
    )


def unmapped_budget(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List budget amounts that map to no account and are therefore excluded from the income statement."""
    return budget.find_unmapped_lines(Books(spark, source_dir, settings).budget_lines)


def unmatched_bank_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count bank postings with no matching document, by transaction type."""
    return activity.summarize_unexplained_by_type(
        Books(spark, source_dir, settings).bank_activity
    )


def unmapped_groups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List work groups that match no location rule, with the hours excluded from the summaries as a result."""
    books = Books(spark, source_dir, settings)
    return staff.find_unlocated_groups(books.group_locations, books.placed_entries)


def document_balance_check(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine entire landed documents that have no lines, do not sum to their total or are unbalanced journals."""
    invalid_documents = controls.find_invalid_documents(
        read_table(spark, source_dir, "txn_documents")
    )
    quarantined = Warehouse(spark, output_dir).replace(
        "quarantined_documents", invalid_documents
    )
    return quarantined.select(
        "doc_seq", "tenant", "entity", "doc_id", "finding", "expected", "found"
    )


def duplicate_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate vendor bills to prevent double payment."""
    return controls.find_duplicate_bills(read_table(spark, source_dir, "txn_documents"))


def document_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile every bill, credit, purchase and deposit with its payables or bank leg in the general ledger."""
    books = Books(spark, source_dir)
    return controls.reconcile_documents(
        books.landed("txn_documents"), books.stored_postings
    )


def ledger_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the latest reports against the stored profit-and-loss ledger for added, removed and changed postings."""
    books = Books(spark, source_dir)
    latest_postings = books.fresh_ledger("PL").select(
        "tenant", "txn_date", "txn_id", "acc_id", "amount"
    )
    return controls.find_restatements(
        books.stored_postings.filter("ledger = 'PL'"), latest_postings
    )
