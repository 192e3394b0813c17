"""Merge late-arriving, repaired or edited pages and record the resulting changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.operators.changes import SAME, compare_rows
from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.plans import merges
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.keyed import PatchedTable
from tallybarn.sources.pages import RECORD_ORDER
from tallybarn.sources.warehouse import Warehouse, in_partitions

CHANGE_COLUMNS = (
    "table_name",
    "tenant",
    "entity",
    "week_of",
    "record_id",
    "version_no",
    "change_kind",
    "changed_columns",
)


def apply_corrections(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the latest source data into timesheets, users, job codes and the dimension history, and return the diff.

    Returns every key present before or after the merge, labelled with the table's job name and classified as added,
    removed, changed or unchanged. All but the unchanged keys are appended to ``log/corrections``, which is committed
    atomically with the tables.
    """
    warehouse = Warehouse(spark, output_dir)

    def merge_and_diff(
        job_name: str,
        table: str,
        merge_fn: Callable[[], DataFrame],
        keys: Sequence[str],
        ignored_cols: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Run the merge and return the table's changes and unchanged keys. The last of ``keys`` is the record ID."""
        before_df = warehouse.read(table) if warehouse.exists(table) else None
        old_lineage = warehouse.lineage(table)
        after_df = merge_fn()
        rewritten_partitions = dict(
            old_lineage.items() ^ warehouse.lineage(table).items()
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            if table == "timesheets" or not rewritten_partitions:
                return df.filter(in_partitions(rewritten_partitions))
            return join_dimension(
                df,
                PatchedTable(warehouse, table, keys).last_patched_keys(),
                keys,
                "left_semi",
            )

        snapshots = [
            filter_affected_rows(df).drop(*ignored_cols)
            for df in (after_df.limit(0) if before_df is None else before_df, after_df)
        ]
        changes_df = materialize(
            compare_rows(*snapshots, keys).filter(F.col("change_kind") != SAME)
        )
        unchanged_df = join_dimension(
            after_df.select(*keys), changes_df, keys, "left_anti"
        ).withColumn("change_kind", F.lit(SAME))
        return tuple(
            df.withColumnRenamed(keys[-1], "record_id").withColumn(
                "table_name", F.lit(job_name)
            )
            for df in (changes_df, unchanged_df)
        )

    def upsert_and_diff(job_name: str, table: str) -> tuple[DataFrame, DataFrame]:
        merge_fn = partial(merges.upsert_pages, warehouse, table, source_dir, settings)
        return merge_and_diff(
            job_name, table, merge_fn, merges.UPSERT_TABLES[table][-1], RECORD_ORDER
        )

    merge_timesheets_fn = partial(
        merges.merge_timesheets, warehouse, source_dir, settings
    )
    merge_history_fn = partial(merges.merge_history, warehouse, source_dir, settings)
    timesheet_key = ("tenant", "week_of", "timesheet_id")
    with warehouse.together():
        results = run_concurrently(
            spark,
            partial(
                merge_and_diff,
                "time_ingest_run",
                "timesheets",
                merge_timesheets_fn,
                timesheet_key,
                [merges.WEEK_MONTH],
            ),
            partial(upsert_and_diff, "time_users_upsert", "time_users"),
            partial(upsert_and_diff, "jobcodes_upsert", "jobcodes"),
            partial(
                merge_and_diff,
                "dimension_history",
                "dimension_history",
                merge_history_fn,
                merges.VERSION_KEY,
            ),
        )
        changes_df, unchanged_df = map(stack, zip(*results))
        if not changes_df.isEmpty():
            run_no = F.lit(warehouse.version("log/corrections") + 1).alias("run_no")
            warehouse.replace_partitions(
                "log/corrections",
                changes_df.select(*CHANGE_COLUMNS, run_no),
                ["run_no"],
            )
    return stack([changes_df, unchanged_df]).select(*CHANGE_COLUMNS)
