"""Shared logic for the dashboard jobs: publishing ``Books`` tables, extracts and data quality findings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallybarn.finance.segments import explode_by_family
from tallybarn.operators.concurrency import run_concurrently
from tallybarn.plans.books import Books
from tallybarn.plans.yearly import YearlyTables
from tallybarn.settings import Settings
from tallybarn.sources.warehouse import Warehouse, log_findings

log = logging.getLogger(__name__)

PARTITION_COLUMNS = {
    "gold_ledger": ["fiscal_year"],
    "allocated_ledger": ["fiscal_year"],
    "workforce_summary": ["summary_level"],
}


class DashboardRun(ExitStack):
    """A single run of a dashboard job. Tables published inside a ``with`` block are committed atomically on exit.

    If ``write`` is false, nothing is published: tables remain lazy DataFrames and findings are only logged.

    Attributes:
        stamp_of: Returns a table's input fingerprint. A table already written from the same inputs is not rebuilt.
        yearly: Refreshes the ledgers and their totals incrementally by fiscal year instead of rebuilding them in full.
        published: The names of the ``Books`` tables published so far in this run.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        settings: Settings,
        write: bool = True,
    ) -> None:
        super().__init__()
        self.books = Books(spark, source_dir, settings)
        self.warehouse = Warehouse(spark, output_dir) if write else None
        self.stamp_of: Callable[[str], str] | None = None
        self.yearly: YearlyTables | None = None
        self.published: list[str] = []

    def __enter__(self) -> DashboardRun:
        if self.warehouse:
            self.enter_context(self.warehouse.together())
        return self

    def publish(self, table: str) -> DataFrame:
        """Publish a ``Books`` table; downstream tables then read the published rows."""
        if self.yearly and self.yearly.keeps(table):
            df = self._unless_finished(table, getattr(self.yearly, table))
        else:
            df = self._store(
                table,
                lambda: getattr(self.books, table),
                PARTITION_COLUMNS.get(table, ()),
            )
        setattr(self.books, table, df)
        self.published.append(table)
        return df

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish an arbitrary DataFrame as table ``name``."""
        return self._store(name, lambda: df, partition_by)

    def export(self, table: str) -> DataFrame:
        """Publish a ``Books`` table as ``extracts/<table>``, partitioned by segment family."""
        return self.save(
            f"extracts/{table}",
            explode_by_family(getattr(self.books, table)),
            ["family"],
        )

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Publish findings as ``findings/<name>`` and log the first few. Findings do not fail the run."""
        return log_findings(name, self.save(f"findings/{name}", findings))

    def side_by_side(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps concurrently."""
        return run_concurrently(self.books.spark, *steps)

    def _store(
        self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str]
    ) -> DataFrame:
        if self.warehouse is None:
            return build()
        return self._unless_finished(
            name,
            lambda stamp: self.warehouse.replace(name, build(), partition_by, stamp),
        )

    def _unless_finished(
        self, name: str, write: Callable[[str | None], DataFrame]
    ) -> DataFrame:
        stamp = self.stamp_of and self.stamp_of(name)
        if stamp and (existing_df := self.warehouse.resume(name, stamp)) is not None:
            log.info("%s is already finished", name)
            return existing_df
        return write(stamp)
