"""Streaming aggregation of ledger postings into monthly actuals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybarn.finance.ledger import ACTUALS_KEY, aggregate_monthly_totals
from tallybarn.operators.merge import upsert
from tallybarn.plans.books import Books
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.tables import stream_table
from tallybarn.sources.warehouse import Warehouse
from tallybarn.streaming.runner import apply_batches


def stream_monthly_actuals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update monthly actuals incrementally as postings arrive, including postings backdated by years.

    Postings go through the same transformations as the batch ledger, using the accounts and rules as of
    job start. The state holds one running total per location, account and month; each micro-batch emits
    its updated totals, which are upserted into the table.
    """
    books = Books(spark, source_dir, settings)
    warehouse = Warehouse(spark, output_dir)

    def process_batch(updated_totals: DataFrame, _: int) -> None:
        # The row count is bounded by locations, accounts and months, so one file per year is enough.
        by_year = updated_totals.repartition("fiscal_year")
        warehouse.merge(
            "current_actuals", by_year, partial(upsert, keys=ACTUALS_KEY), "fiscal_year"
        )

    books.stored_postings = stream_table(
        spark, source_dir, "ledger_postings", files_per_batch
    )
    totals = aggregate_monthly_totals(
        books.reported_postings, settings.first_fiscal_year
    )
    return apply_batches(totals, process_batch, warehouse, "current_actuals")
