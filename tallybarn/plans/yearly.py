"""Incremental refresh of the curated ledger, its allocation and its monthly totals, by fiscal year.

Each year's partition records a fingerprint of its inputs: that year's postings, and the current rules and accounts.
A run rebuilds the years whose fingerprint changed and leaves the other files in place. The exchange rate is not part
of the fingerprint. Amounts are stored in their original currency and converted in the tables' views, which is also
exact for totals because conversion never rounds. Only the legs added by the allocation are rounded after conversion,
so only they are rebuilt when the rate changes.

Postings of unchanged years are not scanned: a published ledger is partitioned by year, and landed Parquet files are
pruned using :mod:`tallybarn.sources.file_index`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn import __version__
from tallybarn.accounting.ledgers import build_conversion_sql
from tallybarn.finance import allocation, ledger
from tallybarn.functions.dates import fiscal_year
from tallybarn.functions.money import CONVERTED_TOTAL_TYPE, rate_to_sql
from tallybarn.operators.changes import (
    compute_group_digests,
    table_digest,
    stable_fingerprint,
)
from tallybarn.operators.concurrency import locked_cached_property
from tallybarn.plans.books import Books
from tallybarn.plans.stored_ledger import LEDGER_YEAR
from tallybarn.sources.file_index import FileIndex
from tallybarn.sources.tables import list_parquet_files
from tallybarn.sources.warehouse import (
    Warehouse,
    in_partitions,
    partition_columns,
    partition_name,
)

_BY_YEAR = ["fiscal_year"]
_BY_YEAR_AND_LEGS = ["fiscal_year", "legs"]


def read_lineage_by_year(warehouse: Warehouse, table: str) -> dict[int, str]:
    """Return the lineage of a published ledger's profit-and-loss postings by fiscal year, reading only metadata."""
    partitions = [
        (partition_columns(partition), lineage)
        for partition, lineage in warehouse.lineage(table).items()
    ]
    return {
        int([*columns.values()][-1]): lineage
        for columns, lineage in partitions
        if columns.get("ledger", "PL") == "PL"
    }


class YearlyTables:
    """Publishes the three yearly tables of ``books``. ``years`` maps each fiscal year to its postings' lineage."""

    def __init__(
        self,
        warehouse: Warehouse,
        books: Books,
        years: Mapping[int, str],
        index: FileIndex | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._books = books
        self._years = years
        self._index = index

    @classmethod
    def of_landed(cls, warehouse: Warehouse, books: Books) -> YearlyTables:
        """Create an instance from the landed postings, keeping all columns. A year's lineage is its rows' digest."""
        files = list_parquet_files(books.spark, books.source_dir, "ledger_postings")
        books.keep_all_stored_columns()
        postings_df = (
            books.stored_postings.filter("ledger = 'PL'")
            .withColumn(LEDGER_YEAR, fiscal_year("txn_date"))
            .drop("fx_rate")
        )
        if files is None:
            return cls(
                warehouse,
                books,
                {
                    row[LEDGER_YEAR]: str(row.digest)
                    for row in compute_group_digests(
                        postings_df, [LEDGER_YEAR]
                    ).collect()
                },
            )
        index = FileIndex(warehouse, "ledger_postings", LEDGER_YEAR)
        return cls(warehouse, books, index.update(files, postings_df), index)

    def keeps(self, table: str) -> bool:
        """Return whether the table can be refreshed by year. Totals of allocated (hence rounded) amounts cannot."""
        is_exact = (
            table == "monthly_actuals" and not self._books.settings.allocate_cattle
        )
        return is_exact or table in ("gold_ledger", "allocated_ledger")

    def gold_ledger(self, stamp: str | None = None) -> DataFrame:
        """Refresh and return the curated ledger."""
        view_sql = f"SELECT * EXCEPT (amount_shown) FROM ({self._converted()})"
        return self._warehouse.refresh_partitions(
            "gold_ledger", self._curate, _BY_YEAR, self._sources, stamp, view_sql
        )

    def monthly_actuals(self, stamp: str | None = None) -> DataFrame:
        """Refresh the monthly totals from the published curated ledger if it is up to date, else from the postings."""
        first_year = self._books.settings.first_fiscal_year
        published_lineage = self._curated_years()
        fingerprints = {
            year: fingerprint
            for year, fingerprint in self._sources.items()
            if year >= first_year
        }

        def build_partitions(years: list[int]) -> DataFrame:
            is_up_to_date = published_lineage and all(
                published_lineage.get(year) == fingerprints[year] for year in years
            )
            curated_df = (
                self._warehouse.read_stored("gold_ledger")
                if is_up_to_date
                else self._curate(years)
            )
            return ledger.aggregate_totals_by_currency(
                curated_df.filter(F.col("fiscal_year").isin(years)), "amount_shown"
            )

        view_sql = f"SELECT * EXCEPT (postings) FROM ({actuals_with_counts_sql(rate_to_sql(self._books.settings.fx_rate))})"
        return self._warehouse.refresh_partitions(
            "monthly_actuals", build_partitions, _BY_YEAR, fingerprints, stamp, view_sql
        )

    def allocated_ledger(self, stamp: str | None = None) -> DataFrame:
        """Refresh the allocated ledger from the curated ledger published by :meth:`gold_ledger`."""
        shares_df = self._books.herd_shares
        fx_rate = self._books.settings.fx_rate

        def build_partitions(stale_partitions: list[tuple[int, str]]) -> DataFrame:
            curated_df = self._warehouse.spark.sql(
                self._converted(), stored=self._warehouse.read_stored("gold_ledger")
            )
            legs_df = allocation.allocate(
                curated_df.filter(
                    F.col("fiscal_year").isin([year for year, _ in stale_partitions])
                ),
                shares_df,
            )
            return legs_df.selectExpr(
                "* EXCEPT (amount_cad, amount_display, fx_rate)",
                "IF(leg > 0, amount_cad, NULL) AS rounded_cad",
                "IF(leg > 0, amount_display, NULL) AS rounded_display",
                "IF(leg > 0, 'added', 'original') AS legs",
            ).filter(
                in_partitions(
                    partition_name(_BY_YEAR_AND_LEGS, values)
                    for values in stale_partitions
                )
            )

        extra_inputs = {
            "original": (),
            "added": (table_digest(shares_df), fx_rate.normalize()),
        }
        fingerprints = {
            (year, leg_type): stable_fingerprint(lineage, extra_inputs[leg_type])
            for year, lineage in self._curated_years().items()
            for leg_type in extra_inputs
        }
        view_sql = f"""
            SELECT * EXCEPT (amount_shown, rounded_cad, rounded_display, legs, amount_cad, amount_display),
                coalesce(rounded_cad, amount_cad) AS amount_cad,
                coalesce(rounded_display, amount_display) AS amount_display
            FROM ({self._converted()})"""
        return self._warehouse.refresh_partitions(
            "allocated_ledger",
            build_partitions,
            _BY_YEAR_AND_LEGS,
            fingerprints,
            stamp,
            view_sql,
        )

    @locked_cached_property
    def _sources(self) -> dict[int, str]:
        """A fingerprint of all inputs to the curated postings, by fiscal year."""
        rules, accounts_df = self._books.tables("rules", "dim_account")
        accounts_digest = table_digest(
            accounts_df.select("acc_id", "account_type", "profit_type")
        )
        rule_lines = [rules[name].lines for name in ledger.RULE_SETS]
        shared_inputs = (
            __version__,
            self._books.stored_postings.dtypes,
            rule_lines,
            accounts_digest,
        )
        return {
            year: stable_fingerprint(lineage, shared_inputs)
            for year, lineage in self._years.items()
        }

    def _curate(self, years: list[int]) -> DataFrame:
        books = self._books
        stored_df = self._books.stored_postings
        if self._index:
            stored_df = stored_df.filter(self._index.holding(years))
        year_column = (
            F.col(LEDGER_YEAR)
            if LEDGER_YEAR in stored_df.columns
            else fiscal_year("txn_date")
        )
        postings_df = stored_df.filter(year_column.isin(years)).drop(LEDGER_YEAR)
        classified_df = ledger.classify_postings(
            postings_df, books.chart, books.rules, books.settings.fx_rate
        )
        curated_df = ledger.add_display_amount(
            classified_df, books.dim_account, "amount_adj", "amount_shown"
        )
        return curated_df.drop("amount_cad", "fx_rate")

    def _curated_years(self) -> dict[int, str]:
        return read_lineage_by_year(self._warehouse, "gold_ledger")

    def _converted(self) -> str:
        fx_rate = self._books.settings.fx_rate
        return (
            f"SELECT *, {rate_to_sql(fx_rate)} AS fx_rate, {build_conversion_sql('amount_adj', fx_rate)} AS amount_cad, "
            f"{build_conversion_sql('amount_shown', fx_rate)} AS amount_display FROM {{stored}}"
        )


def actuals_with_counts_sql(rate_sql: str) -> str:
    """Build a query that converts the ``{stored}`` monthly totals at ``rate_sql`` and keeps the ``postings`` count."""
    amount_sql = f"CAST(CAST(usd_total AS DECIMAL(22, 2)) * {rate_sql} + cad_total AS {CONVERTED_TOTAL_TYPE})"
    key_sql = ", ".join(ledger.ACTUALS_KEY)
    return f"SELECT {key_sql}, 'Actual' AS data_type, {amount_sql} AS amount_cad, postings FROM {{stored}}"
