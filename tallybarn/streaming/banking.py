"""Streaming reconciliation of bank postings with their source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.banking.activity import get_cash_candidates, get_cash_postings
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.plans.books import Books
from tallybarn.sources.keyed import KeyedTable
from tallybarn.sources.tables import stream_table
from tallybarn.sources.warehouse import Warehouse
from tallybarn.streaming.runner import apply_batches

MATCH_KEY = ("txn_id", "entity")


def stream_bank_matching(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match bank postings to their purchases and deposits, regardless of arrival order.

    A stream-stream outer join would need a watermark and could not retract a match. Instead, both sides are
    persisted: the first line of each transaction's earliest received document version, and every posting, matched
    or not. Each micro-batch appends matches for its own postings and for stored postings affected by its documents.
    """
    warehouse = Warehouse(spark, output_dir)
    postings = get_cash_postings(
        stream_table(spark, source_dir, "ledger_postings", files_per_batch),
        Books(spark, source_dir).chart,
    )
    lines = get_cash_candidates(
        stream_table(spark, source_dir, "txn_documents", files_per_batch)
    ).drop("txn_date")
    candidates = KeyedTable(
        warehouse,
        "bank_candidates",
        MATCH_KEY,
        ["doc_seq", "line_pos"],
        lowest_wins=True,
        found_by=MATCH_KEY,
    )
    matches = KeyedTable(
        warehouse,
        "bank_matches",
        [*MATCH_KEY, "row_id"],
        ["batch_no"],
        found_by=MATCH_KEY,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, spark)
        pending = batch.filter("row_id IS NOT NULL").select(*postings.columns)
        new_lines = batch.filter("row_id IS NULL").select(*lines.columns)
        candidates.append(new_lines, batch_id)
        if warehouse.exists(matches.name):
            pending = materialize(
                pending.unionByName(
                    matches.read_keys(new_lines).select(*postings.columns)
                )
            )
        matched = join_dimension(
            pending,
            candidates.read_keys(pending).drop("line_pos"),
            MATCH_KEY,
            spread="row_id",
        )
        matches.append(
            matched.withColumn("batch_no", F.lit(batch_id).cast("long")), batch_id
        )

    return apply_batches(
        stack([postings, lines]), process_batch, warehouse, matches.name
    ).select(
        "row_id", "txn_id", "txn_date", "acc_id", "amount", "doc_seq", "activity_acc_id"
    )
