"""Books derived from the published silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallybarn.accounting import ledgers
from tallybarn.banking import activity
from tallybarn.plans.books import Books
from tallybarn.plans.load import LEDGER_TABLES
from tallybarn.settings import Settings
from tallybarn.sources.warehouse import Warehouse

# Tables whose published name matches their Books attribute.
_DIMENSIONS = ("dim_account", "timesheets", "time_users", "jobcodes", "time_groups")
_LINE_FACTS = ("fact_sales_lines", "fact_cash_lines", "fact_journal_lines")
SILVER_INPUTS = (
    *_DIMENSIONS,
    *_LINE_FACTS,
    "linked_transactions",
    *LEDGER_TABLES.values(),
)
# Inputs maintained manually by the finance team are not conformed, and are read directly from the landing zone.
MANUAL_INPUTS = ("budget_rows", "business_rules", "input_sheets")


class SilverBooks(Books):
    """Books that read their ledgers, accounts, document lines and timesheets from a warehouse."""

    def __init__(
        self, warehouse: Warehouse, source_dir: str, settings: Settings
    ) -> None:
        super().__init__(warehouse.spark, source_dir, settings)
        self._silver = dict(zip(SILVER_INPUTS, warehouse.read_together(*SILVER_INPUTS)))
        for table in _DIMENSIONS:
            setattr(self, table, self._silver[table])
        self.chart = self.dim_account
        merged_df = ledgers.union_ledgers(
            {name: self._silver[table] for name, table in LEDGER_TABLES.items()}
        )
        self.stored_postings = ledgers.merged_to_landed_schema(merged_df)

    def explaining_accounts(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the offset accounts derived from the conformed transaction links and line facts."""
        links_df = self._silver["linked_transactions"]
        fact_dfs = [self._silver[table] for table in _LINE_FACTS]
        return activity.get_offset_accounts_from_facts(
            links_df, fact_dfs, self.chart, self.rules, wanted
        )
