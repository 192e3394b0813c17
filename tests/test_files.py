"""Tests that raw landed files load as the same tables as their Parquet equivalents."""

import csv
import json
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tallybarn.accounting.ledgers import in_light_load
from tallybarn.operators.schema import SchemaError
from tallybarn.plans.accounting import dim_item
from tallybarn.plans.finance import income_statement
from tallybarn.plans.responses import unpack_master_responses
from tallybarn.plans.timekeeping import time_ingest_run
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources import files
from tallybarn.sources.responses import extract_supplemental_pages
from tallybarn.sources.tables import read_table
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    day,
    collect_sorted_rows,
    read_supplied_table,
)


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_csv(path: Path, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)


def as_json(value):
    return float(value) if isinstance(value, Decimal) else str(value)


def group_rows(table, *keys):
    groups = defaultdict(list)
    for row in read_supplied_table(table).to_pylist():
        groups[tuple(row.pop(key) for key in keys)].append(row)
    return groups.items()


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write the supplied tables in their raw JSON and CSV formats and return the root directory."""
    root = tmp_path_factory.mktemp("raw")
    for (tenant, entity), documents in group_rows("txn_documents", "tenant", "entity"):
        records = [
            {name: value for name, value in row.items() if value is not None}
            for row in documents
        ]
        text = json.dumps(records, indent=2, default=as_json)
        write(root / f"txn_documents/tenant={tenant}/entity={entity}/all.json", text)
    write(root / "txn_documents/tenant=007/entity=Bill/none.json", "[]")
    write(root / "txn_documents/tenant=007/entity=Bill/blank.json", "")
    for row in read_supplied_table("entity_pages").to_pylist():
        name = "entity_pages/tenant={tenant}/entity={entity}/pulled_on={pulled_on}/{page_id}.json"
        write(root / name.format(**row), row["body"])
    for row in read_supplied_table("report_files").to_pylist():
        name = "report_files/tenant={tenant}/report={report}/report_date={report_date}/{file_id}.json"
        write(root / name.format(**row), row["body"])
    for (file_name,), rows in group_rows("budget_rows", "file_name"):
        used_columns = [
            name
            for name in files.BUDGET_HEADINGS
            if any(row[name] is not None for row in rows)
        ]
        lines = [[row[name] for name in used_columns] for row in rows]
        write_csv(
            root / "budget_rows" / file_name,
            [[files.BUDGET_HEADINGS[name] for name in used_columns], *lines],
        )
    for (sheet,), rows in group_rows("input_sheets", "sheet"):
        rows.sort(key=lambda row: row["line_no"])
        write_csv(root / f"input_sheets/{sheet}.csv", [row["cells"] for row in rows])
    for name in (
        "ledger_postings",
        "setup_lists",
        "account_tree",
        "business_rules",
        "fx_quotes",
    ):
        rows = read_supplied_table(name).to_pylist()
        columns_desc = sorted(rows[0], reverse=True)
        write_csv(
            root / name / "all.csv",
            [columns_desc, *([row[column] for column in columns_desc] for row in rows)],
        )
    return str(root)


@pytest.mark.parametrize(
    "name",
    [
        "txn_documents",
        "entity_pages",
        "report_files",
        "budget_rows",
        "input_sheets",
        "ledger_postings",
        "fx_quotes",
    ],
)
def test_raw_files_match_parquet_schema_and_rows(spark, raw, name):
    raw_df, parquet_df = (
        read_table(spark, source, name) for source in (raw, get_data_dir("sf0.001"))
    )
    assert raw_df.dtypes == parquet_df.dtypes
    assert sorted(map(repr, raw_df.collect())) == sorted(
        map(repr, parquet_df.collect())
    )


def test_job_runs_directly_on_raw_files(spark, raw):
    assert_matches_sql(
        income_statement(spark, raw), "income_statement", get_data_dir("sf0.001")
    )


def test_light_load_prunes_report_date_partitions(spark, raw):
    recent_df = read_table(spark, raw, "report_files").filter(
        in_light_load("report_date", DEFAULT_SETTINGS.as_of)
    )
    plan = recent_df._jdf.queryExecution().executedPlan().toString()
    assert "report_date" in plan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_read_exports_preserves_file_names_and_line_endings(spark, tmp_path):
    write(tmp_path / "loads 1+2 (100%).csv", "a,b\r\n1,2\r\n")
    assert collect_sorted_rows(
        files.read_exports(spark, str(tmp_path)), "file_name", "body"
    ) == [("loads 1+2 (100%).csv", "a,b\r\n1,2\r\n")]


def test_truncated_json_and_missing_csv_columns_raise_errors(spark, tmp_path):
    # Synthetic JSON, deliberately truncated.
    write(
        tmp_path / "documents/tenant=T/entity=Bill/cut.json", '[{"doc_id": "1"}, {"doc_'
    )
    with pytest.raises(Py4JJavaError, match="cut.json"):
        files.read_documents(spark, str(tmp_path / "documents")).collect()
    write(tmp_path / "units.csv", "Location\nNorth\n")
    with pytest.raises(SchemaError, match="Unit"):
        files.read_typed_csv(
            spark, str(tmp_path / "units.csv"), "Location string, Unit double"
        )


def test_responses_unpack_into_entries_and_master_pages(spark, tmp_path):
    entry = {
        "id": 5,
        "user_id": 7,
        "date": "2026-03-02",
        "duration": 60,
        "state": "OPEN",
    }
    time_response = {
        "results": {"timesheets": {"5": entry}},
        "supplemental_data": {"users": {"7": {"id": 7}}},
        "more": False,
    }
    write(
        tmp_path / "tenant=HighRange/pulled_on=2026-03-09/3.json",
        json.dumps(time_response),
    )
    write(
        tmp_path / "tenant=HighRange/pulled_on=2026-03-09/4.json",
        '{"results": {"timesheets": []}}',
    )
    entries_df = files.read_timesheet_pulls(spark, str(tmp_path))
    assert (
        entries_df.dtypes
        == read_table(spark, get_data_dir("sf0.001"), "timesheet_pulls").dtypes
    )
    assert collect_sorted_rows(
        entries_df, "timesheet_id", "page_id", "user_id", "work_date", "entry_state"
    ) == [("5", 3, "7", day("2026-03-02"), "OPEN")]

    pages_df = extract_supplemental_pages(
        files.read_time_responses(spark, str(tmp_path))
    )
    assert [
        (entity, json.loads(body))
        for entity, body in collect_sorted_rows(pages_df, "entity", "body")
    ] == [("users", {"7": {"id": 7}})]


def test_truncated_response_is_reported_and_deletes_no_timesheets(spark, tmp_path):
    def write_response(pulled_on, page_id, entry_id, duration, truncate_at=None):
        entry = {
            "id": entry_id,
            "user_id": 7,
            "date": "2026-02-24",
            "duration": duration,
        }
        supplemental_data = {
            "users": {"7": {"id": 7, "username": "kim"}},
            "jobcodes": {"2": {"id": 2, "name": "Fencing"}},
        }
        body = json.dumps(
            {
                "results": {"timesheets": {entry_id: entry}},
                "supplemental_data": supplemental_data,
            }
        )
        write(
            tmp_path
            / f"timesheet_pulls/tenant=HighRange/pulled_on={pulled_on}/{page_id}.json",
            body[:truncate_at],
        )

    def run_ingest():
        return collect_sorted_rows(
            time_ingest_run(spark, str(tmp_path), output.root),
            "timesheet_id",
            "duration",
        )

    output = Warehouse(spark, str(tmp_path / "out"))
    write_response("2026-03-02", 1, "a", 60)
    write_response("2026-03-02", 2, "b", 60)
    write_response("2026-03-09", 3, "a", 90)
    # Synthetic response, deliberately truncated.
    write_response("2026-03-09", 4, "b", 90, truncate_at=-30)
    assert run_ingest() == [("HRa", 60), ("HRb", 60)]
    assert collect_sorted_rows(
        output.read("findings/damaged_time_responses"), "page_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        output.read("time_users"), "username"
    ) + collect_sorted_rows(output.read("jobcodes"), "job_name") == [
        ("kim",),
        ("Fencing",),
    ]
    write_response("2026-03-09", 4, "b", 90)
    assert run_ingest() == [("HRa", 90), ("HRb", 90)]


def test_master_responses_keep_array_duplicates_and_last_record_per_map_key(
    spark, tmp_path
):
    # The malformed responses are synthetic.
    responses = [
        (
            "Item",
            '{"QueryResponse": {"Item": [{"Id": "1", "Name": "Oats", "Active": true}, {"Id": "1"}]}}',
        ),
        ("Item", '{"QueryResponse": {"Item": []}}'),
        ("Vendor", '{"QueryResponse": {"Vendor": [{"Id": "2", "DisplayName": ""}]}}'),
        ("Vendor", '{"QueryResponse": {"Vendor": {}}}'),
        ("users", '{"supplemental_data": {"users": {"7": {"username": "old"}}}}'),
        (
            "users",
            '{"supplemental_data": {"users": {"7": {"username": "older"}, "7": {"id": 9, "username": "new"}}}}',
        ),
        ("groups", '{"results": {"groups": {"3": '),
    ]
    for page_id, (entity, body) in enumerate(responses):
        write(
            tmp_path
            / f"master_responses/tenant=T/entity={entity}/pulled_on=2026-03-09/{page_id}.json",
            body,
        )
    output = Warehouse(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        unpack_master_responses(spark, str(tmp_path), output.root).drop(
            "tenant", "pulled_on"
        )
    ) == [
        (0, 1, "Item", "1", "Oats", True, True),
        (0, 2, "Item", "1", None, None, True),
        (2, 1, "Vendor", "2", "", None, False),
        (5, 2, "users", "7", "new", None, True),
    ]
    assert collect_sorted_rows(
        output.read("findings/damaged_master_responses"), "page_id"
    ) == [(3,), (6,)]
    assert collect_sorted_rows(dim_item(spark, str(tmp_path)), "item_name") == [
        (None,),
        ("Oats",),
    ]


def test_read_budgets_handles_quoted_newlines_and_per_file_headers(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        [
            ["\ufeffLocation", "Account", "May"],
            ["North", 'T 1 Two\nlines, "quoted"', "5"],
        ],
    )
    write_csv(
        tmp_path / "b.csv",
        [[*map(str, range(100)), "May", "Location"], [*"x" * 100, "7", "South"]],
    )
    assert collect_sorted_rows(
        files.read_budgets(spark, str(tmp_path)),
        "file_name",
        "location_name",
        "account_label",
        "may",
    ) == [
        ("a.csv", "North", 'T 1 Two\nlines, "quoted"', 5),
        ("b.csv", "South", None, 7),
    ]
