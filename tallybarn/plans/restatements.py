"""Restate past quarters, or the exchange rate, without a full reload.

These jobs update the stored ledgers, the curated ledger and the monthly actuals, and commit all three atomically.
The next daily close propagates the change to the other dashboard tables.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.accounting import ledgers
from tallybarn.finance.ledger import ACTUALS_KEY
from tallybarn.functions.money import rate, rate_to_sql
from tallybarn.plans.load import MERGED_LEDGERS_TABLE, AccountingLoad
from tallybarn.plans.stored_ledger import read_stored_rate
from tallybarn.plans.yearly import (
    YearlyTables,
    actuals_with_counts_sql,
    read_lineage_by_year,
)
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.reports import unreadable_files
from tallybarn.sources.tables import fingerprint
from tallybarn.sources.warehouse import collect_partition_values

_PRE_BACKFILL_ACTUALS_TABLE = "log/actuals_before_backfill"


def quarter_backfill_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    quarters: Collection[date] | None = None,
    tenants: Collection[str] | None = None,
) -> DataFrame:
    """Backfill past quarters of the profit-and-loss ledger from new reports; return the actuals before and after.

    Stored postings are overwritten for each tenant and calendar quarter that has postings in the reports. All others,
    including later ones, are kept. Quarters are committed one at a time, each rebuilding only its own fiscal years,
    and posting counts per slice are logged in ``log/restated_slices``. An interrupted backfill can be rerun, and still
    compares against the actuals from before the first attempt. A published ledger keeps its exchange rate.

    Args:
        quarters: Any date in each quarter to restate, in processing order. Defaults to all quarters, newest first.
        tenants: The tenants to restate. Defaults to all tenants.
    """
    restatement = _Restatement(spark, source_dir, output_dir, settings)
    warehouse = restatement.load.warehouse
    books = restatement.load.books
    quarter_starts = quarters and [
        day.replace(month=day.month - (day.month - 1) % 3, day=1) for day in quarters
    ]
    run_inputs = [
        fingerprint(spark, source_dir, ["report_files"]),
        *[sorted({*(values or ())}) for values in (quarter_starts, tenants)],
    ]
    stamp = f"{run_inputs} {books.settings}"
    before_df = warehouse.resume(_PRE_BACKFILL_ACTUALS_TABLE, stamp)
    if before_df is None:
        before_df = warehouse.replace(
            _PRE_BACKFILL_ACTUALS_TABLE, restatement.actuals(), stamp=stamp
        )

    files_df = books.landed("report_files")
    if tenants is not None:
        files_df = files_df.filter(files_df.tenant.isin(*tenants))
    report_df = ledgers.report_rows(files_df, "PL", books.rules)
    warehouse.report("backfill_malformed", ledgers.find_malformed_postings(report_df))
    warehouse.report("backfill_unreadable", unreadable_files(report_df))
    batch_df = ledgers.postings(
        ledgers.batch_to_merged_schema(report_df, "PL"),
        books.chart,
        books.settings.fx_rate,
    ).withColumns(
        {
            "is_adjust": F.lit(None).cast("string"),
            "quarter": F.trunc("txn_date", "quarter"),
        }
    )
    for quarter in (
        sorted(collect_partition_values(batch_df, "quarter"), reverse=True)
        if quarter_starts is None
        else quarter_starts
    ):
        restatement.replace_quarters(
            batch_df.filter(batch_df.quarter == quarter).drop("quarter")
        )
    return _compare_actuals(before_df, restatement.actuals())


def rate_change_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Revalue the ledgers and actuals at the rate quoted for the as-of date; return the actuals before and after.

    No postings or totals are rewritten. Unpublished books are first stored at the rate in ``settings``.
    """
    restatement = _Restatement(spark, source_dir, output_dir, settings)
    before_df = restatement.actuals()
    old_rate = restatement.fx_rate
    restatement.adopt_spot_rate()
    rate_columns = {
        "rate_before": rate(old_rate),
        "rate_after": rate(restatement.fx_rate),
    }
    return (
        _compare_actuals(before_df, restatement.actuals())
        .drop("postings_before", "postings_after")
        .withColumns(rate_columns)
    )


class _Restatement:
    """The published books, synced with the current rules. Bootstrapped from the landed ledgers on first use."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        settings: Settings,
    ) -> None:
        if settings.allocate_cattle:
            raise ValueError(
                "actuals are restated before the cattle allocation; the daily close allocates them"
            )
        self.load = AccountingLoad(spark, source_dir, output_dir, settings)
        with self.load.warehouse.together():
            if (
                stored_rate := read_stored_rate(
                    self.load.warehouse, MERGED_LEDGERS_TABLE
                )
            ) is None:
                self.load.stored_ledger(MERGED_LEDGERS_TABLE).replace(
                    self.load.landed_ledgers()
                )
            else:
                self.load.books.settings = dataclasses.replace(
                    settings, fx_rate=stored_rate
                )
            self._follow_ledger()

    @property
    def fx_rate(self) -> Decimal:
        return self.load.books.settings.fx_rate

    def actuals(self) -> DataFrame:
        stored_df = self.load.warehouse.read_stored("monthly_actuals")
        return stored_df.sparkSession.sql(
            actuals_with_counts_sql(rate_to_sql(self.fx_rate)), stored=stored_df
        )

    def replace_quarters(self, postings: DataFrame) -> None:
        warehouse = self.load.warehouse
        log_table = "log/restated_slices"
        with warehouse.together():
            slices_df = self.load.stored_ledger(MERGED_LEDGERS_TABLE).replace_quarters(
                postings
            )
            log_df = slices_df.withColumn(
                "run_no", F.lit(warehouse.version(log_table) + 1)
            )
            self.load.all_of(
                {
                    log_table: lambda: warehouse.replace_partitions(
                        log_table, log_df, ["run_no"]
                    ),
                    "actuals": self._follow_ledger,
                }
            )

    def adopt_spot_rate(self) -> None:
        with self.load.warehouse.together():
            self.load.adopt_spot_rate()
            self.load.stored_ledger(MERGED_LEDGERS_TABLE).revalue()
            self._follow_ledger()

    def _follow_ledger(self) -> DataFrame:
        warehouse = self.load.warehouse
        books = self.load.books
        books.stored_postings = ledgers.merged_to_landed_schema(
            warehouse.read(MERGED_LEDGERS_TABLE)
        )
        yearly_tables = YearlyTables(
            warehouse, books, read_lineage_by_year(warehouse, MERGED_LEDGERS_TABLE)
        )
        yearly_tables.gold_ledger()
        return yearly_tables.monthly_actuals()


def _compare_actuals(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    old_df, new_df = (
        actuals_df.selectExpr(
            *ACTUALS_KEY,
            f"amount_cad AS amount_{suffix}",
            f"postings AS postings_{suffix}",
        )
        for actuals_df, suffix in ((before_df, "before"), (after_df, "after"))
    )
    count_columns = ["postings_before", "postings_after"]
    joined_df = old_df.join(new_df, list(ACTUALS_KEY), "full").fillna(0, count_columns)
    return joined_df.select(
        *ACTUALS_KEY, "amount_before", "amount_after", *count_columns
    )
