"""A published ledger whose exchange rate can change without rewriting its data.

Postings are stored signed and in their original currency, partitioned by fiscal year. ``amount_cad`` and ``fx_rate``
exist only in the table's view, so a rate change writes just one version file. An update overwrites only the partitions
whose postings changed, so downstream tables can reuse their other partitions; see :mod:`tallybarn.plans.yearly`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting import ledgers
from tallybarn.accounting.accounts import expense_accounts
from tallybarn.functions.dates import fiscal_year
from tallybarn.functions.money import rate_to_sql
from tallybarn.operators.changes import (
    SAME,
    compare_rows,
    compute_group_digests,
    table_digest,
)
from tallybarn.operators.concurrency import locked_cached_property
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import replace_from_date
from tallybarn.operators.schema import require_same_columns
from tallybarn.sources.warehouse import (
    Warehouse,
    in_partitions,
    partition_name,
    collect_partition_values,
)

LEDGER_YEAR = "ledger_year"
SLICE_KEY = ("ledger", "tenant", "quarter_start")


def read_stored_rate(warehouse: Warehouse, table: str) -> Decimal | None:
    """Return the exchange rate of a published ledger, or ``None`` if the table does not exist."""
    return (
        Decimal(json.loads(warehouse.stamp(table))["fx_rate"])
        if warehouse.exists(table)
        else None
    )


class StoredLedger:
    """Writer for ``table``. Every update signs amounts by ``chart`` and converts at ``fx_rate``, like a full load."""

    def __init__(
        self, warehouse: Warehouse, table: str, chart: DataFrame, fx_rate: Decimal
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._chart = chart
        self._fx_rate = fx_rate

    def replace(self, postings: DataFrame) -> DataFrame:
        """Overwrite the entire ledger with the signed ``postings``."""
        df = _to_storage_schema(postings)
        return self._warehouse.replace(
            self._table, df, _partition_columns(df), *self._notes()
        ).drop(LEDGER_YEAR)

    def revalue(self) -> DataFrame:
        """Update only the exchange rate and the amount signs."""
        return self._amend(F.lit(False), lambda df: df)

    def replace_tail(
        self, batch_df: DataFrame, scope_columns: Sequence[str]
    ) -> DataFrame:
        """Within each ``scope_columns`` group, overwrite the postings from the batch's earliest date onward."""
        batch_df = _to_storage_schema(batch_df)
        first_year = min(collect_partition_values(batch_df, LEDGER_YEAR), default=None)
        return self._amend(
            F.col(LEDGER_YEAR) >= first_year,
            lambda df: replace_from_date(df, batch_df, "txn_date", scope_columns),
        )

    def replace_quarters(self, batch_df: DataFrame) -> DataFrame:
        """Overwrite only the (ledger, tenant, calendar quarter) slices that have postings in the batch.

        Returns those slices with their ``postings_replaced`` and ``postings_added`` counts.
        """
        batch_df = _to_storage_schema(batch_df)
        slices_df = materialize(
            _with_quarter_start(batch_df)
            .groupBy(*SLICE_KEY)
            .agg(F.count("*").alias("postings_added"))
        )
        month_starts = F.array(
            *[F.add_months("quarter_start", offset) for offset in range(3)]
        )
        partitions_df = slices_df.select(
            "ledger", F.explode(F.transform(month_starts, lambda day: fiscal_year(day)))
        ).distinct()
        partition_filter = in_partitions(
            partition_name(_partition_columns(batch_df), values)
            for values in partitions_df.collect()
        )

        def join_slices(df: DataFrame, how: str) -> DataFrame:
            return join_dimension(_with_quarter_start(df), slices_df, SLICE_KEY, how)

        before_df = self._warehouse.read_stored(self._table)
        require_same_columns(before_df, batch_df)
        self._amend(
            partition_filter,
            lambda df: join_slices(df, "left_anti")
            .drop("quarter_start")
            .unionByName(batch_df),
        )
        replaced_counts_df = (
            join_slices(before_df.filter(partition_filter), "left_semi")
            .groupBy(*SLICE_KEY)
            .count()
        )
        return join_dimension(
            slices_df,
            replaced_counts_df.withColumnRenamed("count", "postings_replaced"),
            SLICE_KEY,
        ).fillna(0)

    def _amend(
        self, partition_filter: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the affected partitions, and write only those whose content changed."""
        stored_df = self._warehouse.read_stored(self._table)
        partition_by = _partition_columns(stored_df)
        if (
            json.loads(self._warehouse.stamp(self._table))["expense_accounts"]
            != self._expense_accounts
        ):
            signed_df = ledgers.add_signed_amount(
                stored_df.withColumnRenamed("amount_adj", "stored_adj"), self._chart
            )
            partition_filter |= F.col(LEDGER_YEAR).isin(
                collect_partition_values(
                    signed_df.filter("amount_adj <> stored_adj"), LEDGER_YEAR
                )
            )
        before_df = stored_df.filter(partition_filter)
        after_df = transform(ledgers.add_signed_amount(before_df, self._chart)).select(
            *[f"`{name}`" for name in stored_df.columns]
        )
        diff_df = compare_rows(
            compute_group_digests(before_df, partition_by),
            compute_group_digests(after_df, partition_by),
            partition_by,
        )
        changed_partitions = (
            diff_df.filter(F.col("change_kind") != SAME).select(*partition_by).collect()
        )
        changed_df = after_df.filter(
            in_partitions(
                partition_name(partition_by, values) for values in changed_partitions
            )
        )
        return self._warehouse.replace_partitions(
            self._table, changed_df, partition_by, changed_partitions, *self._notes()
        ).drop(LEDGER_YEAR)

    def _notes(self) -> tuple[str, str]:
        stamp = json.dumps(
            {"fx_rate": str(self._fx_rate), "expense_accounts": self._expense_accounts}
        )
        amount_cad_sql = ledgers.build_conversion_sql("amount_adj", self._fx_rate)
        return (
            stamp,
            f"SELECT *, {amount_cad_sql} AS amount_cad, {rate_to_sql(self._fx_rate)} AS fx_rate FROM {{stored}}",
        )

    @locked_cached_property
    def _expense_accounts(self) -> str:
        return table_digest(expense_accounts(self._chart).select("acc_id"))


def _to_storage_schema(postings: DataFrame) -> DataFrame:
    return postings.drop("amount_cad", "fx_rate").withColumn(
        LEDGER_YEAR, fiscal_year("txn_date")
    )


def _partition_columns(df: DataFrame) -> list[str]:
    return [name for name in ("ledger", LEDGER_YEAR) if name in df.columns]


def _with_quarter_start(postings: DataFrame) -> DataFrame:
    return postings.withColumn("quarter_start", F.trunc("txn_date", "quarter"))
