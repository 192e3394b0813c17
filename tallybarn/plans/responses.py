"""Job that extracts master records from the source systems' raw responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.sources.files import read_pages
from tallybarn.sources.pages import parsed_pages, find_unreadable_pages
from tallybarn.sources.responses import (
    ENTITY_SECTIONS,
    extract_master_pages,
    get_records_per_pull,
    summarize_records,
)
from tallybarn.sources.warehouse import Warehouse

_PULL_KEY = ["tenant", "entity", "pulled_on"]


def unpack_master_responses(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract parties, products, users, job codes and groups from the raw files in ``master_responses``.

    Publishes each entity's records with all their fields, quarantines corrupt responses and logs record counts per
    tenant. Returns each record's id, name and status, and whether its pull is complete.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = materialize(
        extract_master_pages(read_pages(spark, f"{source_dir}/master_responses"))
    )

    def process_entity(entity: str) -> tuple[DataFrame, DataFrame]:
        parsed = materialize(parsed_pages(pages, entity))
        records = warehouse.replace(
            f"master_records/{entity}", get_records_per_pull(parsed, entity)
        )
        return summarize_records(records, entity), find_unreadable_pages(parsed, entity)

    records, unreadable = map(
        stack,
        zip(
            *run_concurrently(
                spark, *[partial(process_entity, entity) for entity in ENTITY_SECTIONS]
            )
        ),
    )
    counts = records.groupBy("tenant", "entity").agg(F.count("*").alias("records"))
    corrupt_responses, _ = run_concurrently(
        spark,
        lambda: warehouse.report("damaged_master_responses", unreadable),
        lambda: warehouse.replace("log/master_records", counts),
    )
    incomplete_pulls = materialize(
        corrupt_responses.select(*_PULL_KEY)
        .distinct()
        .withColumn("pull_complete", F.lit(False))
    )
    return (
        join_dimension(records, incomplete_pulls, _PULL_KEY)
        .select(*records.columns, "pull_complete")
        .fillna({"pull_complete": True})
    )
