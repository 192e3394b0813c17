"""Tests for the report on undeclared fields in landed JSON. The corrupt bodies are synthetic."""

from tallybarn.plans.quality import undeclared_fields
from tallybarn.sources.warehouse import Warehouse
from tests.support import day, landing, page, collect_sorted_rows


def test_counts_values_by_path_and_stores_undeclared_values(spark, tmp_path):
    vendors_json = (
        '[{"Id": 1, "Id": "1", "Tax": {"Rates": [[1.50, 2e3], [], null, true]}}, null, '
    )
    vendors_json += '{"Id": "", "a.b": "\\ud800"}]'
    pages = [
        page("Vendor", "2026-01-10", vendors_json),
        page("Vendor", "2026-02-10", [{"Id": "1", "Balance": "much"}]),
        page(
            "groups", "2026-02-10", '{"1": {"id": 0}, "1": {"manager_ids": ["7", "7"]}}'
        ),
        page("Customer", "2026-02-10", [{"DisplayName": "Mill"}]),
        page("Unknown", "2026-02-10", [{"Id": "1"}]),
        *[
            page("Item", "2026-02-10", body)
            for body in ("", '[{"Id"', '{"Id": "1"}', '[{"Level": NaN}]', "[] []")
        ],
    ]
    output = Warehouse(spark, str(tmp_path / "out"))
    fields_df = undeclared_fields(
        spark, landing(tmp_path, entity_pages=pages), output.root
    )
    assert collect_sorted_rows(
        fields_df,
        "field_path",
        "json_type",
        "value_count",
        "record_count",
        "is_declared",
    ) == [
        ("Balance", "string", 1, 1, True),
        ("DisplayName", "string", 1, 1, False),
        ("Id", "string", 3, 3, True),
        ("Tax.Rates[]", "boolean", 1, 1, False),
        ("Tax.Rates[][]", "number", 2, 1, False),
        ("a.b", "string", 1, 1, False),
        ("manager_ids[]", "string", 2, 1, True),
    ]
    seen_dates = collect_sorted_rows(
        fields_df.filter("field_path = 'Id'"), "first_seen", "last_seen"
    )
    assert seen_dates == [(day("2026-01-10"), day("2026-02-10"))]
    undeclared_df = output.read("findings/undeclared_values").filter(
        f"source_id = {pages[0]['page_id']}"
    )
    assert collect_sorted_rows(undeclared_df, "value") == [
        ("1.50",),
        ("2e3",),
        ("?",),
        ("true",),
    ]
    assert output.read("findings/unreadable_bodies").count() == 5


def test_report_paths_are_declared_at_any_nesting_depth(spark, tmp_path):
    depth = 1500
    body = (
        '{"Rows": {"Row": [' * depth
        + '{"type": "Data", "ColData": [{"value": "", "href": "x"}]}'
        + "]}}" * depth
    )
    report_file = {
        "file_id": 1,
        "tenant": "T",
        "report": "PL",
        "report_date": day("2026-01-01"),
        "body": body,
    }
    assert collect_sorted_rows(
        undeclared_fields(spark, landing(tmp_path, report_files=[report_file])),
        "field_path",
        "is_declared",
    ) == [
        ("Rows.Row[]." * depth + path, path != "ColData[].href")
        for path in ("ColData[].href", "ColData[].value", "type")
    ]
