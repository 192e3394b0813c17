"""Tests that reruns pick up content changes in landed data. The corrupt pages are synthetic."""

import json
import random
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from tallybarn.accounting import masters
from tallybarn.operators.changes import compare_rows, table_digest
from tallybarn.plans import merges
from tallybarn.plans.accounting import dimension_history
from tallybarn.plans.corrections import apply_corrections
from tallybarn.plans.timekeeping import time_ingest_run, time_users_upsert
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources import tables
from tallybarn.sources.pages import RECORD_ORDER
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    day,
    landing,
    page,
    collect_sorted_rows,
    make_timesheet,
)

MONDAYS = [str(day("2025-03-17") + timedelta(weeks=week)) for week in range(5)]
WITHDRAW_MISSING_SETTINGS = replace(DEFAULT_SETTINGS, withdraw_missing=True)


@pytest.fixture
def reland(tmp_path):
    """Return a factory that creates a new source directory containing only the given rows."""
    counter = count()
    return lambda **rows_by_table: landing(
        tmp_path / f"landing{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def users(pulled_on, **usernames):
    return page(
        "users",
        pulled_on,
        {
            user_id: {"id": user_id, "username": name}
            for user_id, name in usernames.items()
        },
    )


def again(original, replacement):
    """Return a copy of the original page with the replacement page's body."""
    return original | {"body": replacement["body"]}


def random_page(rng, page_id):
    """Generate rows for a page that is missing, truncated or has random content. Row counts are fixed when present."""
    pulled_on = MONDAYS[page_id // 8]
    entity = ("users", "jobcodes", "Item", "timesheets")[page_id % 4]
    ids = rng.sample(range(5), 3)
    random_draw = rng.random()
    if random_draw < 0.25:
        return []
    if entity == "timesheets":
        work_dates = [
            str(day(pulled_on) - timedelta(days=rng.randrange(1, 25))) for _ in ids
        ]
        seconds = rng.choice([60, 120])
        return [
            make_timesheet(str(n), pulled_on, date, page_id=page_id, duration=seconds)
            for n, date in zip(ids, work_dates)
        ]
    name_fields = ["username", "name", "Name"]
    records = {
        n: {"id": n, "Id": n} | dict.fromkeys(name_fields, rng.choice("aab"))
        for n in ids
    }
    body = json.dumps(list(records.values()) if entity == "Item" else records)
    return [
        page(entity, pulled_on, body[:-9] if random_draw < 0.4 else body)
        | {"page_id": page_id}
    ]


def test_incremental_runs_match_full_load_as_pages_are_added_corrupted_updated_and_deleted(
    spark, reland, output
):
    rng, pages = random.Random(3), {}
    for change_rate in (0.7, 0.5, 0.1, 0.3):
        pages |= {
            page_id: random_page(rng, page_id)
            for page_id in range(40)
            if rng.random() < change_rate
        }
        rows = [row for page_rows in pages.values() for row in page_rows]
        rng.shuffle(rows)
        source = reland(
            entity_pages=[row for row in rows if "body" in row],
            timesheet_pulls=[row for row in rows if "body" not in row],
        )
        apply_corrections(spark, source, output.root, WITHDRAW_MISSING_SETTINGS)
        assert_matches_sql(
            output.read("timesheets").drop(merges.WEEK_MONTH), "time_ingest_run", source
        )
        assert_matches_sql(
            output.read("time_users").drop(*RECORD_ORDER), "time_users_upsert", source
        )
        assert_matches_sql(
            output.read("jobcodes").drop(*RECORD_ORDER), "jobcodes_upsert", source
        )
        assert_matches_sql(
            output.read("dimension_history"), "dimension_history", source
        )


def test_changes_are_logged_once_after_failure_and_rerun_writes_nothing(
    spark, reland, output, monkeypatch
):
    users_page = users("2025-03-17", a="kim")
    timesheet = make_timesheet("1", "2025-03-17", "2025-03-10")
    unchanged_timesheet = make_timesheet("2", "2025-01-13", "2025-01-06")
    apply_corrections(
        spark,
        reland(
            entity_pages=[users_page], timesheet_pulls=[timesheet, unchanged_timesheet]
        ),
        output.root,
    )
    old_files = {
        file for file in output.read("timesheets").inputFiles() if "2025-01-01" in file
    }
    source = reland(
        entity_pages=[again(users_page, users("2025-03-17", b="lee"))],
        timesheet_pulls=[timesheet | {"duration": 7200}, unchanged_timesheet],
    )

    def fail_on_corrections_log(warehouse, name, *args, publish=Warehouse._publish):
        assert name != "log/corrections", "stopped on purpose"
        return publish(warehouse, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="on purpose"
    ):
        patch.setattr(Warehouse, "_publish", fail_on_corrections_log)
        apply_corrections(spark, source, output.root)
    assert collect_sorted_rows(output.read("timesheets"), "hours") == [(1.0,), (1.0,)]

    changes = [
        ("HR1", "changed", "duration,hours"),
        ("Ta", "removed", None),
        ("Tb", "added", None),
    ]
    columns = ("record_id", "change_kind", "changed_columns")
    assert collect_sorted_rows(
        apply_corrections(spark, source, output.root), *columns
    ) == sorted([*changes, ("HR2", "same", None)])
    assert (
        collect_sorted_rows(
            output.read("log/corrections").filter("run_no > 1"), *columns
        )
        == changes
    )
    assert old_files and old_files < set(output.read("timesheets").inputFiles())

    files = sorted(Path(output.root).rglob("*"))
    assert (
        collect_sorted_rows(
            apply_corrections(spark, source, output.root), "change_kind"
        )
        == [("same",)] * 3
    )
    assert sorted(Path(output.root).rglob("*")) == files


def test_upsert_parses_only_corrected_page_and_restores_archived_record(
    spark, reland, output, monkeypatch
):
    first = users("2025-03-17", a="first", b="other")
    second = users("2025-03-24", a="wrong")
    third = users("2025-03-31", c="third")
    parse_calls = []
    parse = merges.parsed_pages
    time_users_upsert(spark, reland(entity_pages=[first, second, third]), output.root)
    monkeypatch.setattr(
        merges,
        "parsed_pages",
        lambda pages, entity: parse_calls.append(pages) or parse(pages, entity),
    )
    source = reland(entity_pages=[again(second, users("2025-03-24", d="right")), third])
    usernames = collect_sorted_rows(
        time_users_upsert(spark, source, output.root), "username"
    )
    assert usernames == [("first",), ("other",), ("right",), ("third",)]
    assert [collect_sorted_rows(df, "page_id") for df in parse_calls] == [
        [(second["page_id"],)]
    ]


def test_corrected_pull_merges_into_history_without_reparsing_other_pulls(
    spark, reland, output, monkeypatch
):
    pulls = [
        page("Vendor", f"2026-0{month}-10", [{"Id": "1"}]) for month in (1, 2, 3, 4)
    ]
    truncated_source = reland(
        entity_pages=[pulls[0], pulls[1] | {"body": "[{"}, *pulls[2:]]
    )
    assert dimension_history(spark, truncated_source, output.root).count() == 2
    parse_calls, parse = [], masters.spans_of_pulls
    monkeypatch.setattr(
        masters,
        "spans_of_pulls",
        lambda pages, known: parse_calls.append(pages) or parse(pages, known),
    )
    corrected_df = dimension_history(
        spark, reland(entity_pages=pulls[1:3]), output.root
    )
    assert collect_sorted_rows(
        corrected_df, "version_no", "valid_from", "valid_to"
    ) == [(1, day("2026-01-10"), None)]
    assert [collect_sorted_rows(df, "page_id") for df in parse_calls] == [
        [(pulls[1]["page_id"],)]
    ]


def test_week_reverts_to_older_pull_only_when_newer_pull_is_withdrawn(reland, output):
    def merge_and_get_ids(*rows, settings=DEFAULT_SETTINGS):
        merged_df = merges.merge_timesheets(
            output, reland(timesheet_pulls=rows), settings
        )
        return [row.timesheet_id for row in merged_df.collect()]

    older = make_timesheet("old", "2025-03-17", "2025-03-10")
    newer = make_timesheet("new", "2025-03-24", "2025-03-11")
    assert merge_and_get_ids(older, newer) == ["HRnew"]
    assert merge_and_get_ids(older | {"duration": 1}) == ["HRnew"]
    assert merge_and_get_ids(older, settings=WITHDRAW_MISSING_SETTINGS) == ["HRold"]


def test_reingesting_repaired_edited_or_empty_responses_matches_full_load(
    spark, tmp_path, output
):
    def write_response(pulled_on, page_id, seconds, truncate_at=None):
        entry = {
            "id": page_id,
            "user_id": page_id,
            "date": "2026-02-24",
            "duration": seconds,
        }
        payload = {"results": {"timesheets": {page_id: entry} if seconds else []}}
        body = json.dumps(
            payload | {"supplemental_data": {"users": {page_id: {"id": page_id}}}}
        )
        (folder := tmp_path / f"timesheet_pulls/tenant=T/pulled_on={pulled_on}").mkdir(
            parents=True, exist_ok=True
        )
        (folder / f"{page_id}.json").write_text(body[:truncate_at])

    def run_ingest():
        hours = collect_sorted_rows(
            time_ingest_run(spark, str(tmp_path), output.root), "timesheet_id", "hours"
        )
        return hours, collect_sorted_rows(output.read("time_users"), "user_id")

    (
        same_page_id_dir := tmp_path
        / "master_responses/tenant=T/entity=users/pulled_on=2026-03-02"
    ).mkdir(parents=True)
    (same_page_id_dir / "2.json").write_text(
        json.dumps({"supplemental_data": {"users": {"9": {"id": 9}}}})
    )
    write_response("2026-03-02", 1, 3600, truncate_at=-9)
    write_response("2026-03-02", 2, 3600)
    write_response("2026-03-09", 3, 3600)
    assert run_ingest() == ([("T3", 1.0)], [("T2",), ("T3",), ("T9",)])
    write_response("2026-03-02", 1, 3600)
    write_response("2026-03-02", 2, 7200)
    write_response("2026-03-09", 3, None)
    assert run_ingest() == (
        [("T1", 1.0), ("T2", 2.0)],
        [("T1",), ("T2",), ("T3",), ("T9",)],
    )


def test_incremental_pull_writes_only_changed_users_and_versions(spark, reland, output):
    def make_vendor_page(pulled_on, renamed_id):
        return page(
            "Vendor",
            pulled_on,
            [{"Id": n, "DisplayName": "AB"[n == renamed_id]} for n in range(300)],
        )

    initial_pages = [
        users("2025-03-17", **{f"u{n}": "old" for n in range(300)}),
        make_vendor_page("2025-03-17", None),
    ]
    apply_corrections(spark, reland(entity_pages=initial_pages), output.root)
    initial_files = {
        table: set(output.read(table).inputFiles())
        for table in ("time_users", "dimension_history")
    }
    source = reland(
        entity_pages=[
            *initial_pages,
            users("2025-03-24", u1="new", z="new"),
            make_vendor_page("2025-03-24", 7),
        ]
    )
    apply_corrections(spark, source, output.root)
    for table, files in initial_files.items():
        assert files < set(output.read(table).inputFiles())
        assert collect_sorted_rows(
            output.read_stored(table).groupBy("segment").count()
        ) == [(1, 300), (2, 2)]
    assert_matches_sql(
        output.read("time_users").drop(*RECORD_ORDER), "time_users_upsert", source
    )
    assert_matches_sql(output.read("dimension_history"), "dimension_history", source)


def test_corrected_pull_updates_findings_without_reparsing_other_pulls(
    spark, tmp_path, output, monkeypatch
):
    def write_response(pulled_on, entry_id, truncate_at=None):
        body = json.dumps(
            {
                "results": {
                    "timesheets": {entry_id: {"id": entry_id, "date": "2020-01-01"}}
                }
            }
        )
        (folder := tmp_path / f"timesheet_pulls/tenant=T/pulled_on={pulled_on}").mkdir(
            parents=True, exist_ok=True
        )
        (folder / "1.json").write_text(body[:truncate_at])

    def ingest_and_get_findings():
        time_ingest_run(spark, str(tmp_path), output.root)
        out_of_window_df, corrupt_df = (
            output.read(f"findings/{name}")
            for name in ("stray_timesheets", "damaged_time_responses")
        )
        return collect_sorted_rows(
            out_of_window_df, "timesheet_id"
        ), collect_sorted_rows(corrupt_df, "pulled_on")

    write_response("2026-01-05", "old")
    write_response("2026-03-02", "new", truncate_at=-3)
    assert ingest_and_get_findings() == ([("old",)], [(day("2026-03-02"),)])

    parse_calls = []
    for module, name in ((tables, "sound_pulls"), (merges, "damaged_time_responses")):
        monkeypatch.setattr(
            module,
            name,
            lambda raw, parse=getattr(module, name): parse_calls.append(raw)
            or parse(raw),
        )
    write_response("2026-03-02", "new")
    assert ingest_and_get_findings() == ([("new",), ("old",)], [])
    assert {
        row for df in parse_calls for row in collect_sorted_rows(df, "pulled_on")
    } == {(day("2026-03-02"),)}


def test_table_digest_depends_on_content_but_not_row_order(spark):
    def compute_digest(values):
        return table_digest(
            spark.sql(f"SELECT string(a), string(b) FROM VALUES {values} AS t (a, b)")
        )

    assert compute_digest("(1, 2), (3, 4)") == compute_digest("(3, 4), (1, 2)")
    distinct_inputs = [
        "(1, 2), (3, 4)",
        "(1, 4), (3, 2)",
        "(1, NULL)",
        "(NULL, 1)",
        "(1, 1), (1, 1)",
        "(2, 2), (2, 2)",
    ]
    assert len(set(map(compute_digest, distinct_inputs))) == len(distinct_inputs)


def test_compare_rows_uses_null_safe_equality(spark):
    before_df = spark.sql(
        "VALUES (NULL, 1, NULL), (1, 1, NULL), (2, NULL, NULL), (4, 4, 4) AS t (key, z, a)"
    )
    after_df = spark.sql(
        "VALUES (NULL, 1, NULL), (1, NULL, 1), (3, NULL, NULL), (4, 4, 5) AS t (key, z, a)"
    )
    assert collect_sorted_rows(compare_rows(before_df, after_df, ["key"])) == [
        (None, "same", None),
        (1, "changed", "a,z"),
        (2, "removed", None),
        (3, "added", None),
        (4, "changed", "a"),
    ]
