"""Accounting load steps, shared by the single-table jobs and the full ingest run."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.accounting import (
    accounts,
    aging,
    documents,
    fx,
    hierarchy,
    ledgers,
    loads,
    masters,
)
from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import replace_from_date, stack
from tallybarn.operators.schema import require_same_columns
from tallybarn.plans.books import Books
from tallybarn.plans.stored_ledger import StoredLedger
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.pages import find_unreadable_pages
from tallybarn.sources.reports import unreadable_files
from tallybarn.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER_TABLES = {"PL": "silver_profit_loss", "GL": "silver_general_ledger"}
MERGED_LEDGERS_TABLE = "merged_ledgers"
_SNAPSHOT_MONTH = "snapshot_month"


class AccountingLoad:
    """A single accounting load. Each step publishes a table and its findings, then returns the table as read back."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.books = Books(spark, source_dir, settings)
        self.warehouse = Warehouse(spark, output_dir)

    def all_of(
        self, steps: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run independent steps concurrently and return their tables by name."""
        return dict(zip(steps, run_concurrently(self.books.spark, *steps.values())))

    def log_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Log row counts per table and tenant, report each tenant's missing entities, and return the totals."""
        counts = self.warehouse.replace(
            "log/accounting_rows", loads.summarize_written_rows(tables)
        )
        self.warehouse.report(
            "missing_entities",
            loads.missing_entities(self.books.tenants, counts, list(tables)),
        )
        return loads.aggregate_tenant_totals(counts, self.books.settings.fx_rate)

    # Exchange rates

    def fx_rates(self) -> DataFrame:
        """Publish the daily rates and the latest valid rate, and report rejected quotes."""
        quotes = self.books.provider_quotes
        return self._together(
            lambda: self.warehouse.replace("fx_rates", self.books.fx_rates),
            lambda: self.warehouse.replace(
                "fx_last_good", fx.get_latest_valid_rates(quotes)
            ),
            lambda: self.warehouse.report(
                "rejected_fx_quotes", fx.get_rejected_quotes(quotes)
            ),
        )

    def adopt_spot_rate(self) -> None:
        """Select and store the spot rate for the as-of date, and use it for all subsequent conversions."""
        settings = self.books.settings
        spot_df = fx.get_spot_rate(self.fx_rates(), settings.as_of, settings.fx_rate)
        spot_row = self.warehouse.replace("fx_spot", spot_df).first()
        log.info("converting at %s, from %s", spot_row.rate, spot_row.rate_source)
        self.books.settings = dataclasses.replace(settings, fx_rate=spot_row.rate)

    # Dimensions

    def account_classes(self) -> DataFrame:
        """Publish the classified accounts and their hierarchy paths, and report nodes with an unknown parent."""
        return self._together(
            lambda: self.warehouse.replace(
                "account_classes", self.books.account_classes
            ),
            lambda: self.warehouse.replace("account_paths", self.books.account_paths),
            lambda: self.warehouse.report(
                "unknown_parents", hierarchy.unknown_parents(self.books.tree_nodes)
            ),
        )

    def accounts(self, classes: DataFrame) -> DataFrame:
        """Publish the account dimension, enriched with the reporting levels from ``classes``."""
        return self._list_dimension(
            "dim_account", accounts.add_reporting_levels(self.books.chart, classes)
        )

    def classes_farms_terms(self) -> DataFrame:
        """Publish classes, farms and terms as one table, partitioned by dimension."""
        members = accounts.classes_farms_terms(self.books.landed("setup_lists"))
        return self._list_dimension("dim_class_farm_term", members, ["dimension"])

    def items(self) -> DataFrame:
        """Publish the item snapshots, which the fact steps then reuse to avoid re-parsing the pages."""
        self.books.dim_item = self._page_dimension(
            "dim_item", "Item", masters.items, "item_id"
        )
        return self.books.dim_item

    def customers(self) -> DataFrame:
        """Publish the customer snapshots."""
        return self._page_dimension(
            "dim_customer", "Customer", masters.customers, "customer_id"
        )

    def vendors(self) -> DataFrame:
        """Publish the vendor snapshots."""
        return self._page_dimension(
            "dim_vendor", "Vendor", masters.vendors, "vendor_id"
        )

    def _list_dimension(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish the current table and the as-of month's snapshot for a dimension landed as a current-state list."""
        month = self.books.settings.month_start
        with self.warehouse.together():
            current = self.warehouse.replace(table, df, partition_by)
            snapshot = current.withColumn(_SNAPSHOT_MONTH, F.lit(month))
            self.warehouse.replace_partitions(
                f"{table}_snapshots",
                snapshot,
                [_SNAPSHOT_MONTH, *partition_by],
                cleared=[month],
            )
        return current

    def _page_dimension(
        self,
        table: str,
        entity: str,
        conform: Callable[[DataFrame], DataFrame],
        id_column: str,
    ) -> DataFrame:
        """Publish the snapshots, current table and unreadable pages for a dimension landed as monthly pulls.

        Only the few pages that produced no records are re-parsed, to distinguish unreadable pages from empty ones.
        """
        pages = self.books.landed("entity_pages").filter(F.col("entity") == entity)
        month = F.trunc("pulled_on", "month").alias(_SNAPSHOT_MONTH)
        page_key = ["tenant", "pulled_on", "page_id"]

        def report_unreadable_pages() -> DataFrame:
            unmatched_pages = materialize(
                join_dimension(
                    pages.select(*page_key), snapshots, page_key, "left_anti"
                )
            )
            unreadable = find_unreadable_pages(
                join_dimension(pages, unmatched_pages, page_key, "left_semi"), entity
            )
            return self.warehouse.report(f"{table}_unreadable", unreadable)

        with self.warehouse.together():
            records = conform(pages).select("*", month)
            snapshots = self.warehouse.replace_snapshots(
                f"{table}_snapshots", records, pages.select(month)
            )
            snapshots = snapshots.drop(_SNAPSHOT_MONTH)
            self._together(
                lambda: self.warehouse.replace(
                    table, masters.get_current_members(snapshots, id_column)
                ),
                report_unreadable_pages,
            )
        return snapshots

    # Fact tables, partitioned by document type

    def sales_lines(self) -> DataFrame:
        """Publish invoice, sales receipt and credit memo lines."""
        return self._fact(
            "fact_sales_lines", documents.sales_lines, self.books.item_accounts
        )

    def payable_lines(self) -> DataFrame:
        """Publish bill and vendor credit lines."""
        return self._fact(
            "fact_payable_lines", documents.payable_lines, self.books.item_accounts
        )

    def cash_lines(self) -> DataFrame:
        """Publish purchase and deposit lines."""
        return self._fact("fact_cash_lines", documents.cash_lines)

    def journal_lines(self) -> DataFrame:
        """Publish journal entry lines."""
        return self._fact("fact_journal_lines", documents.journal_lines)

    def links(self) -> DataFrame:
        """Publish the transactions linked to invoice, sales receipt and bill lines."""
        return self._fact(
            "linked_transactions", documents.line_links, self.books.item_accounts
        )

    def _fact(
        self, table: str, flatten: Callable[..., DataFrame], *lookups: DataFrame
    ) -> DataFrame:
        return self.warehouse.replace(
            table, flatten(self.books.landed("txn_documents"), *lookups), ["entity"]
        )

    # Ledgers and aging

    def ledger(self, ledger: str, light: bool = False) -> DataFrame:
        """Rebuild the ``PL`` or ``GL`` ledger from all reports, or incrementally merge recent ones if ``light``."""
        table = LEDGER_TABLES[ledger]
        light = light and self.warehouse.exists(table)
        files = self._recent_reports() if light else self.books.landed("report_files")
        rows = ledgers.report_rows(files, ledger, self.books.rules)
        new_postings = ledgers.postings(
            rows, self.books.chart, self.books.settings.fx_rate
        )
        target = self.stored_ledger(table)
        return self._together(
            lambda: (
                target.replace_tail(new_postings, ["tenant"])
                if light
                else target.replace(new_postings)
            ),
            lambda: self.warehouse.report(
                f"{table}_malformed", ledgers.find_malformed_postings(rows)
            ),
            lambda: self.warehouse.report(
                f"{table}_unreadable", unreadable_files(rows)
            ),
            lambda: self.warehouse.replace(
                f"log/{table}_files",
                ledgers.count_postings_per_file(files, ledger, rows),
            ),
        )

    def merged_ledgers(self) -> DataFrame:
        """Merge recent reports into both stored ledgers. The first run bootstraps from the landed ledgers."""
        books = self.books
        target = self.stored_ledger(MERGED_LEDGERS_TABLE)
        scope_keys = ["ledger", "tenant"]
        landed = self.landed_ledgers()
        parse_reports = partial(
            ledgers.report_rows, self._recent_reports(), rules=books.rules
        )
        rows_by_ledger = self.all_of(
            {name: partial(parse_reports, name) for name in LEDGER_TABLES}
        )
        rows = ledgers.union_ledgers(rows_by_ledger)
        batch = ledgers.postings(rows, books.chart, books.settings.fx_rate)
        require_same_columns(landed, batch)

        def merge_batch() -> DataFrame:
            if self.warehouse.exists(MERGED_LEDGERS_TABLE):
                return target.replace_tail(batch, scope_keys)
            return target.replace(
                replace_from_date(landed, batch, "txn_date", scope_keys)
            )

        return self._together(
            merge_batch,
            lambda: self.warehouse.report(
                f"{MERGED_LEDGERS_TABLE}_malformed",
                ledgers.find_malformed_postings(rows),
            ),
            lambda: self.warehouse.report(
                f"{MERGED_LEDGERS_TABLE}_unreadable",
                stack(map(unreadable_files, rows_by_ledger.values())),
            ),
        )

    def landed_ledgers(self) -> DataFrame:
        """Return the landed ledgers with all their columns, revalued and conformed to the merged ledger schema."""
        self.books.keep_all_stored_columns()
        landed = ledgers.stored_to_merged_schema(self.books.stored_postings)
        return ledgers.revalue(landed, self.books.chart, self.books.settings.fx_rate)

    def stored_ledger(self, table: str) -> StoredLedger:
        """Return a handle for updating a published ledger with this load's chart of accounts and exchange rate."""
        return StoredLedger(
            self.warehouse, table, self.books.chart, self.books.settings.fx_rate
        )

    def aging(self, reports: Sequence[str] = aging.AGING_REPORTS) -> DataFrame:
        """Publish one aging snapshot per report and date, preserving dates absent from the landed files."""
        files = self.books.aging_files.filter(F.col("report").isin(*reports))
        rows = aging.parse_aging_items(
            files, self.books.rules, self.books.settings.fx_rate
        )
        landed_partitions = files.select("report", "report_date")
        return self._together(
            lambda: self.warehouse.replace_snapshots(
                "aging_snapshots", aging.open_items(rows), landed_partitions
            ),
            lambda: self.warehouse.report(
                "aging_snapshots_unreadable", unreadable_files(rows)
            ),
        )

    def _recent_reports(self) -> DataFrame:
        return self.books.landed("report_files").filter(
            ledgers.in_light_load("report_date", self.books.settings.as_of)
        )

    def _together(
        self, main_write: Callable[[], DataFrame], *side_writes: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run the writes concurrently, commit them atomically, and return the result of ``main_write``."""
        with self.warehouse.together():
            return run_concurrently(self.books.spark, main_write, *side_writes)[0]
