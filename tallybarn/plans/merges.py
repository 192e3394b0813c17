"""Incremental merges that keep tables in sync with the latest landed data.

Each merge detects new or changed pages or pulls (:mod:`tallybarn.sources.applied`), retracts the rows derived from
their previous content, and recomputes only the affected rows. The result matches a full load of the same landed
data. Each table is committed atomically with its change log, so an interrupted run neither loses nor duplicates
rows, and a run without changes writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybarn.accounting import masters
from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import replace_groups, stack, upsert
from tallybarn.settings import Settings
from tallybarn.sources.applied import ChangeSet, detect_and_log_changes
from tallybarn.sources.keyed import KeyedTable, PatchedTable
from tallybarn.sources.pages import RECORD_ORDER, parsed_pages
from tallybarn.sources.responses import damaged_time_responses
from tallybarn.sources.tables import LandedData, read_landed_pages, read_landed_pulls
from tallybarn.sources.warehouse import (
    Warehouse,
    log_findings,
    collect_partition_values,
)
from tallybarn.workforce import staff, timesheets
from tallybarn.workforce.timesheets import PULL_KEY, WEEK_KEY

WEEK_MONTH = "week_month"
# Maps each table upserted from pages to its (entity, conform function, key columns).
UPSERT_TABLES = {
    "time_users": ("users", staff.users, staff.USER_KEY),
    "jobcodes": ("jobcodes", staff.jobcodes, staff.JOBCODE_KEY),
}
VERSION_KEY = ("tenant", "entity", "version_no", "member_id")
_PAGE_KEY = (*PULL_KEY, "page_id")


def merge_timesheets(
    warehouse: Warehouse, source_dir: str, settings: Settings
) -> DataFrame:
    """Recompute the weeks covered by changed pulls and overwrite only their month partitions.

    A week missing from a corrected pull falls back to the latest other pull that contains it, as do the weeks of a
    pull whose responses were re-landed empty or corrupt. Out-of-window rows and corrupt responses are also reported
    incrementally: only changed pulls are checked, and findings for the other pulls are retained.
    """
    landing = read_landed_pulls(warehouse.spark, source_dir)
    checks = {
        "stray_timesheets": lambda raw: timesheets.find_out_of_window_rows(
            landing.unpack(raw)
        )
    }
    if "body" in landing.raw.columns:
        checks["damaged_time_responses"] = damaged_time_responses
    with warehouse.together():
        change_set = detect_and_log_changes(
            warehouse, "timesheets", landing.raw, PULL_KEY, settings.withdraw_missing
        )
        report_tasks = [
            partial(
                _update_pull_findings,
                warehouse,
                *check,
                landing.raw,
                change_set.changed,
            )
            for check in checks.items()
        ]
        return run_concurrently(
            warehouse.spark,
            partial(_merge_timesheet_weeks, warehouse, landing, change_set),
            *report_tasks,
        )[0]


def _merge_timesheet_weeks(
    warehouse: Warehouse, landing: LandedData, arrivals: ChangeSet
) -> DataFrame:
    (pulls, unpack), (active_pulls, changed) = landing, arrivals
    if changed is None:
        return warehouse.replace(
            "timesheets",
            _with_week_month(timesheets.entries(unpack(pulls))),
            [WEEK_MONTH],
        )
    if changed.isEmpty():
        return warehouse.read("timesheets")

    weeks = timesheets.explode_covered_weeks(changed)
    months = collect_partition_values(_with_week_month(weeks), WEEK_MONTH)
    overlapping_pulls = materialize(
        join_dimension(
            timesheets.explode_covered_weeks(active_pulls), weeks, WEEK_KEY, "left_semi"
        )
    )
    entries = timesheets.entries(unpack(_filter_to_pulls(pulls, overlapping_pulls)))
    recomputed = _with_week_month(join_dimension(entries, weeks, WEEK_KEY, "left_semi"))

    existing = warehouse.read("timesheets").filter(F.col(WEEK_MONTH).isin(months))
    merged = replace_groups(
        join_dimension(existing, changed, PULL_KEY, "left_anti"),
        recomputed,
        WEEK_KEY,
        "pulled_on",
    )
    return warehouse.replace_partitions(
        "timesheets", merged.select(*existing.columns), [WEEK_MONTH], months
    )


def _update_pull_findings(
    warehouse: Warehouse,
    name: str,
    check: Callable[[DataFrame], DataFrame],
    pulls: DataFrame,
    changed: DataFrame | None,
) -> DataFrame:
    if changed is None or not warehouse.exists(f"findings/{name}"):
        return warehouse.report(name, check(pulls))
    existing = warehouse.read(f"findings/{name}")
    if changed.isEmpty():
        return log_findings(name, existing)
    findings = stack(
        [
            join_dimension(existing, changed, PULL_KEY, "left_anti"),
            check(_filter_to_pulls(pulls, changed)),
        ]
    )
    return warehouse.report(name, findings.select(*existing.columns))


def _filter_to_pulls(rows: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the rows that belong to ``pulls``. The ``pulled_on`` filter enables partition pruning."""
    pruned = rows.filter(
        F.col("pulled_on").isin(collect_partition_values(pulls, "pulled_on"))
    )
    return join_dimension(pruned, pulls, PULL_KEY, "left_semi")


def upsert_pages(
    warehouse: Warehouse, table: str, source_dir: str, settings: Settings
) -> DataFrame:
    """Upsert records from new or changed pages into ``time_users`` or ``jobcodes``.

    Each page is parsed once and its records are persisted in ``parsed/<table>``. They are re-read only for ids whose
    latest record was removed by a correction. A page missing from its pull is treated as deleted. In the target
    table, only the ids on the changed pages are shuffled and written.
    """
    entity, conform, keys = UPSERT_TABLES[table]
    pages, unpack = read_landed_pages(warehouse.spark, source_dir, [entity])
    parsed_table = KeyedTable(warehouse, f"parsed/{table}", _PAGE_KEY, ["run_no"])
    dimension = PatchedTable(warehouse, table, keys)
    run_no = warehouse.version(parsed_table.name) + 1

    def parse_pages(raw: DataFrame) -> DataFrame:
        # A timesheets response and a response for the entity itself can share a page number.
        grouped_pages = parsed_pages(unpack(raw), entity).groupBy(*_PAGE_KEY)
        return grouped_pages.agg(F.collect_list("records").alias("bodies"))

    def get_latest_records(df: DataFrame) -> DataFrame:
        return conform(
            df.select(
                *_PAGE_KEY,
                F.lit(entity).alias("entity"),
                F.explode("bodies").alias("records"),
            )
        )

    with warehouse.together():
        delete_scope = settings.withdraw_missing or pages.select(*PULL_KEY)
        changed = detect_and_log_changes(
            warehouse, table, pages, _PAGE_KEY, delete_scope
        ).changed
        if changed is None:
            parsed_table.append(
                parse_pages(pages).withColumn("run_no", F.lit(run_no)), run_no
            )
            return dimension.replace(get_latest_records(parsed_table.read()))
        existing = dimension.read()
        if changed.isEmpty():
            return existing

        # A deleted page is stored as a tombstone row with no bodies.
        parsed_changes = materialize(
            join_dimension(
                changed,
                parse_pages(join_dimension(pages, changed, _PAGE_KEY, "left_semi")),
                _PAGE_KEY,
            )
        )
        parsed_table.append(parsed_changes.withColumn("run_no", F.lit(run_no)), run_no)
        batch = incoming = materialize(get_latest_records(parsed_changes))
        retracted = join_dimension(
            join_dimension(existing, changed, _PAGE_KEY, "left_semi"),
            batch,
            [keys[-1], *_PAGE_KEY],
            "left_anti",
        )
        if not (retracted := materialize(retracted.select(*keys))).isEmpty():
            batch = batch.unionByName(
                join_dimension(
                    get_latest_records(parsed_table.read()),
                    retracted,
                    keys,
                    "left_semi",
                )
            )
        affected = materialize(
            join_dimension(existing, stack([incoming, retracted]), keys, "left_semi")
        )
        merged = upsert(
            join_dimension(affected, changed, _PAGE_KEY, "left_anti"),
            batch,
            keys,
            RECORD_ORDER,
        )
        return dimension.patch(affected, merged)


def merge_history(
    warehouse: Warehouse, source_dir: str, settings: Settings
) -> DataFrame:
    """Merge new or changed pulls of any age into the SCD2 table ``dimension_history``, parsing only those pulls.

    Only changed versions are written, so a full pull with few changes adds few rows.
    """
    history = PatchedTable(warehouse, "dimension_history", VERSION_KEY)
    pull_key = masters.HISTORY_PULL_KEY
    pages, unpack = read_landed_pages(
        warehouse.spark, source_dir, masters.HISTORY_NAME_FIELDS
    )
    with warehouse.together():
        active_pulls, changed = detect_and_log_changes(
            warehouse, history.name, pages, pull_key, settings.withdraw_missing
        )
        if changed is None:
            return history.replace(
                masters.build_scd2_versions(
                    masters.spans_of_pulls(unpack(pages), active_pulls)
                )
            )
        existing = history.read()
        if changed.isEmpty():
            return existing

        affected = join_dimension(existing, changed, pull_key[:-1], "left_semi")
        new_spans = masters.spans_of_pulls(
            unpack(join_dimension(pages, changed, pull_key, "left_semi")), active_pulls
        )
        merged = masters.build_scd2_versions(
            stack(
                [
                    masters.get_unchanged_spans(affected, active_pulls, changed),
                    new_spans,
                ]
            )
        )
        return history.patch(affected, merged)


def _with_week_month(weeks: DataFrame) -> DataFrame:
    return weeks.withColumn(WEEK_MONTH, F.trunc("week_of", "month"))
