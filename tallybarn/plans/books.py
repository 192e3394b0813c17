"""Definitions of the tables derived from the raw source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybarn.accounting import (
    accounts,
    aging,
    fx,
    hierarchy,
    ledgers,
    masters,
    tenants,
)
from tallybarn.banking import activity
from tallybarn.finance import allocation, budget, commodities, ledger, statement, units
from tallybarn.operators.concurrency import run_concurrently, locked_cached_property
from tallybarn.operators.lineage import materialize
from tallybarn.operators.rules import Rules
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.sheets import get_sheet_lines
from tallybarn.sources.tables import (
    read_landed_pages,
    read_table,
    read_table_with_extra_columns,
)
from tallybarn.workforce import labour, periods, staff, timesheets


class Books:
    """Lazily built catalog of the tables derived from one source directory.

    Each property is a table whose query plan is built on first access and then cached. Assigning to a property
    overrides it for downstream tables, which lets a job point them at the output it has just published. The few
    tables that are read more than once are materialized to scratch storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings

    def landed(self, table_name: str) -> DataFrame:
        """Read a raw table from the source directory."""
        return read_table(self.spark, self.source_dir, table_name)

    def tables(self, *table_names: str) -> list[DataFrame]:
        """Return the named tables, building them concurrently."""
        return run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in table_names]
        )

    def keep_all_stored_columns(self) -> None:
        """Validate the stored ledgers' schema and pass any extra columns through to the derived ledgers."""
        self.stored_postings = read_table_with_extra_columns(
            self.spark, self.source_dir, "ledger_postings"
        )

    def sheet(self, sheet_name: str) -> DataFrame:
        """Return the data lines of a manually maintained sheet."""
        return get_sheet_lines(self.landed("input_sheets"), sheet_name)

    def fresh_ledger(
        self, ledger_name: str, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Build the ``PL`` or ``GL`` ledger from ``files_df``, defaulting to all raw report files."""
        files_df = self.landed("report_files") if files_df is None else files_df
        return ledgers.postings(
            ledgers.report_rows(files_df, ledger_name, self.rules),
            self.chart,
            self.settings.fx_rate,
        )

    @locked_cached_property
    def rules(self) -> Rules:
        return Rules.load(self.landed("business_rules"))

    @locked_cached_property
    def tenants(self) -> DataFrame:
        return tenants.build_tenant_table(self.landed("business_rules"))

    @locked_cached_property
    def provider_quotes(self) -> DataFrame:
        return fx.provider_quotes(self.landed("fx_quotes"))

    @locked_cached_property
    def fx_rates(self) -> DataFrame:
        return fx.build_daily_rates(self.provider_quotes, self.settings.fx_rate)

    @locked_cached_property
    def aging_files(self) -> DataFrame:
        files_df = self.landed("report_files")
        return files_df.filter(files_df["report"].isin(*aging.AGING_REPORTS))

    # Accounts and items

    @locked_cached_property
    def tree_nodes(self) -> DataFrame:
        return hierarchy.tree_nodes(self.landed("account_tree"))

    @locked_cached_property
    def account_paths(self) -> DataFrame:
        return hierarchy.build_node_paths(self.tree_nodes)

    @locked_cached_property
    def account_classes(self) -> DataFrame:
        return hierarchy.classify_accounts(
            self.account_paths, tenants.get_tenant_names(self.rules)
        )

    @locked_cached_property
    def chart(self) -> DataFrame:
        return accounts.build_chart_of_accounts(self.landed("setup_lists"))

    @locked_cached_property
    def dim_account(self) -> DataFrame:
        return materialize(
            accounts.add_reporting_levels(self.chart, self.account_classes)
        )

    @locked_cached_property
    def gold_accounts(self) -> DataFrame:
        return commodities.assign_account_commodities(self.dim_account, self.rules)

    @locked_cached_property
    def dim_item(self) -> DataFrame:
        return masters.items(self.landed("entity_pages"))

    @locked_cached_property
    def item_accounts(self) -> DataFrame:
        return masters.get_latest_records(
            self.dim_item, "item_id", "income_acc_id", "expense_acc_id"
        )

    # Finance

    @locked_cached_property
    def stored_postings(self) -> DataFrame:
        return self.landed("ledger_postings")

    @locked_cached_property
    def classified_postings(self) -> DataFrame:
        return ledger.classify_postings(
            self.stored_postings, self.chart, self.rules, self.settings.fx_rate
        )

    @locked_cached_property
    def gold_ledger(self) -> DataFrame:
        return ledger.add_display_amount(
            *self.tables("classified_postings", "dim_account")
        )

    @locked_cached_property
    def reported_postings(self) -> DataFrame:
        return (
            self.allocated_ledger if self.settings.allocate_cattle else self.gold_ledger
        )

    @locked_cached_property
    def monthly_actuals(self) -> DataFrame:
        return ledger.actuals(self.reported_postings, self.settings.first_fiscal_year)

    @locked_cached_property
    def mixed_sites(self) -> DataFrame:
        return allocation.mixed_sites(self.landed("business_rules"))

    @locked_cached_property
    def herd_shares(self) -> DataFrame:
        herd_df = self.sheet("herd")
        inventory_month = (
            allocation.find_latest_usable_month(herd_df, self.settings.as_of)
            .first()
            .inventory_month
        )
        return materialize(
            allocation.compute_site_shares(
                self.mixed_sites, herd_df, inventory_month, self.rules
            )
        )

    @locked_cached_property
    def allocated_ledger(self) -> DataFrame:
        return allocation.allocate(*self.tables("gold_ledger", "herd_shares"))

    @locked_cached_property
    def budget_lines(self) -> DataFrame:
        return budget.build_monthly_budget(
            self.landed("budget_rows"), self.chart, self.rules, self.settings
        )

    @locked_cached_property
    def budget_vs_actual(self) -> DataFrame:
        budget_df, actuals_df = self.tables("budget_lines", "monthly_actuals")
        return budget.union_with_actuals(
            budget_df, actuals_df, self.rules, self.settings.fx_rate
        )

    @locked_cached_property
    def income_statement(self) -> DataFrame:
        return statement.build_monthly_statement(
            self.budget_vs_actual, self.dim_account
        )

    @locked_cached_property
    def unit_table(self) -> DataFrame:
        return units.parse_unit_lines(self.sheet("units"), self.rules)

    @locked_cached_property
    def unit_rollup(self) -> DataFrame:
        return units.compute_unit_divisors(self.unit_table, self.rules)

    # Workforce

    @locked_cached_property
    def pay_calendar(self) -> DataFrame:
        return periods.pay_calendar(self.sheet("pay_periods"))

    @locked_cached_property
    def payroll_cost(self) -> DataFrame:
        wages_df = labour.filter_wage_postings(
            self.gold_ledger, self.dim_account, self.rules
        )
        with_periods_df = periods.assign_pay_periods(
            wages_df, "txn_date", self.pay_calendar, self.rules, self.settings
        )
        return labour.build_payroll_detail(materialize(with_periods_df), self.rules)

    @locked_cached_property
    def pay_period_dimension(self) -> DataFrame:
        return periods.get_payroll_periods(self.payroll_cost)

    @locked_cached_property
    def payroll_period_summary(self) -> DataFrame:
        return labour.summarize_by_period(
            self.payroll_cost, self.unit_rollup, labour.PAYROLL
        )

    @locked_cached_property
    def timesheets(self) -> DataFrame:
        return timesheets.entries(self.landed("timesheet_pulls"))

    @locked_cached_property
    def time_users(self) -> DataFrame:
        return staff.users(self.landed("entity_pages"))

    @locked_cached_property
    def jobcodes(self) -> DataFrame:
        return staff.jobcodes(self.landed("entity_pages"))

    @locked_cached_property
    def time_groups(self) -> DataFrame:
        pages_df, unpack = read_landed_pages(self.spark, self.source_dir, ["groups"])
        return staff.get_active_groups(unpack(pages_df))

    @locked_cached_property
    def group_locations(self) -> DataFrame:
        return staff.assign_group_locations(self.time_groups, self.rules)

    @locked_cached_property
    def placed_entries(self) -> DataFrame:
        entries_df = labour.enrich_timesheet_entries(
            *self.tables("timesheets", "time_users", "jobcodes", "group_locations")
        )
        return materialize(
            periods.assign_pay_periods(
                entries_df, "work_date", self.pay_calendar, self.rules, self.settings
            )
        )

    @locked_cached_property
    def labour_hours(self) -> DataFrame:
        return labour.build_hours_detail(self.placed_entries, self.rules)

    @locked_cached_property
    def hours_period_summary(self) -> DataFrame:
        return labour.summarize_by_period(
            self.labour_hours, self.unit_rollup, labour.HOURS
        )

    @locked_cached_property
    def workforce_summary(self) -> DataFrame:
        payroll_df, hours_df = self.tables(
            "payroll_period_summary", "hours_period_summary"
        )
        return labour.roll_up_summaries(
            {labour.PAYROLL: payroll_df, labour.HOURS: hours_df}
        )

    # Banking

    def explaining_accounts(self, wanted: DataFrame | None = None) -> DataFrame:
        """Map each transaction to its offset account, covering at least those in ``wanted`` if it is given."""
        documents_df = self.landed("txn_documents")
        return activity.explaining_accounts(
            documents_df, self.item_accounts, self.chart, self.rules, wanted=wanted
        )

    @locked_cached_property
    def activity_account_map(self) -> DataFrame:
        return self.explaining_accounts()

    @locked_cached_property
    def recent_account_map(self) -> DataFrame:
        postings_df = activity.get_bank_postings(self.stored_postings, self.chart)
        return self.explaining_accounts(
            postings_df.filter(
                postings_df.txn_date >= self.settings.trailing_year_start
            )
        )

    @locked_cached_property
    def bank_activity(self) -> DataFrame:
        account_map_df, accounts_df = self.tables("recent_account_map", "dim_account")
        postings_df = activity.get_bank_postings(self.stored_postings, accounts_df)
        return activity.enrich_bank_postings(
            postings_df,
            account_map_df,
            accounts_df,
            self.rules,
            self.settings.trailing_year_start,
        )
