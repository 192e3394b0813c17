"""Streaming upsert of accounting documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybarn.accounting.documents import (
    VERSION_ORDER,
    DOCUMENT_KEY,
    count_posting_lines,
    sum_posting_lines,
)
from tallybarn.functions.dates import parse_iso_timestamp
from tallybarn.sources.keyed import KeyedTable
from tallybarn.sources.tables import stream_table
from tallybarn.sources.warehouse import Warehouse
from tallybarn.streaming.runner import apply_batches


def stream_document_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest version of each document as duplicate, updated and stale versions arrive out of order.

    Uses merge-on-read: micro-batches are appended without reading the table, and readers get the latest version.
    """
    warehouse = Warehouse(spark, output_dir)
    current_documents = KeyedTable(
        warehouse, "current_documents", DOCUMENT_KEY, VERSION_ORDER
    )
    versions = stream_table(spark, source_dir, "txn_documents", files_per_batch).select(
        *DOCUMENT_KEY,
        "doc_seq",
        parse_iso_timestamp("meta_data.last_updated_time").alias("updated_at"),
        "txn_date",
        "total_amt",
        count_posting_lines().alias("line_count"),
        sum_posting_lines().alias("line_total"),
    )
    return apply_batches(
        versions, current_documents.append, warehouse, current_documents.name
    )
