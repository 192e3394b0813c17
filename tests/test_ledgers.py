"""Tests for parsing report trees into ledgers and aging snapshots, and for FX rate selection."""

import json
import random
import time
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count

import pytest

from tallybarn.accounting import aging
from tallybarn.operators.schema import SchemaError
from tallybarn.plans import accounting, analysis, finance, quality
from tallybarn.plans.books import Books
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources.deep_reports import shallow_report
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    make_account,
    assert_matches_sql,
    get_data_dir,
    day,
    write_landed_file,
    landing,
    money,
    make_posting,
    collect_sorted_rows,
    rule,
    read_supplied_table,
)

FILE_IDS = count(1)


def data(*cells):
    """Build a leaf node. Each cell is either a value or a (value, id) pair."""
    col_data = [
        {"value": cell} if isinstance(cell, str) else {"value": cell[0], "id": cell[1]}
        for cell in cells
    ]
    return {"type": "Data", "ColData": col_data}


def leaf(txn_date, amount, memo=""):
    return data(txn_date, ("Bill", "9"), "", "", "North", "", memo, "", amount, "0")


def section(header, *children):
    return {"type": "Section", "Rows": {"Row": list(children)}} | (
        {"Header": {"ColData": [header]}} if header else {}
    )


def report(report_type, report_date, *nodes, tenant="T"):
    body = json.dumps(
        {"Header": {"ReportName": report_type}, "Rows": {"Row": list(nodes)}}
    )
    return {
        "file_id": next(FILE_IDS),
        "tenant": tenant,
        "report": report_type,
        "report_date": day(report_date),
        "body": body,
    }


FEED_HEADER = {"value": "500100 Feed", "id": "7"}


def test_leaves_keep_document_order_and_inherit_nearest_header_at_any_depth(
    spark, tmp_path
):
    deep_node = leaf("2026-01-02", "2", "deep")
    for _ in range(300):
        deep_node = section(None, deep_node)
    tree = section(
        FEED_HEADER,
        leaf("2026-01-01", "1", "first"),
        section(
            {"value": "500110 Hay", "id": ""},
            deep_node,
            leaf("2026-01-03", "3", "after deep"),
        ),
        section(
            {"value": "Tips", "id": "8"}, leaf("2026-01-04", "-.50", "short label")
        ),
        {"type": "Section", "Summary": {}},
        leaf("2026-01-05", "", "last"),
    )
    source = landing(
        tmp_path,
        report_files=[
            report("PL", "2026-01-01", tree, leaf("2026-01-06", "6", "bare"))
        ],
    )
    ledger_df = accounting.silver_profit_loss(spark, source)
    assert collect_sorted_rows(
        ledger_df, "leaf_no", "memo", "acc_id", "acc_num", "acc_name", "amount"
    ) == [
        (1, "first", "T7", "T500100", " Feed", 1),
        (2, "deep", "T7", "T500110", " Hay", 2),
        (3, "after deep", "T7", "T500110", " Hay", 3),
        (4, "short label", "T8", "TTips", None, money("-0.5")),
        (5, "last", "T7", "T500100", " Feed", None),
        (6, "bare", None, None, None, 6),
    ]
    assert_matches_sql(ledger_df, "silver_profit_loss", source)


def nested(file, depth):
    """Return a copy of the file with each ``"DEEP"`` placeholder replaced by a posting nested ``depth`` sections deep."""
    innermost_json = json.dumps(
        section({"value": "500110 Hay", "id": ""}, leaf("2026-01-02", "2", 'deep "]}'))
    )
    return file | {
        "body": file["body"].replace(
            '"DEEP"', '{"Rows": {"Row": [' * depth + innermost_json + "]}}" * depth
        )
    }


def test_parses_reports_beyond_json_parser_depth_limit(spark, tmp_path):
    nodes = [
        section(
            FEED_HEADER,
            leaf("2026-01-01", "1", "first"),
            "DEEP",
            leaf("2026-01-03", "3", "last"),
        ),
        "DEEP",
    ]
    valid_file, corrupt_file = (
        nested(report("PL", "2026-01-01", *nodes), 20_000) for _ in range(2)
    )
    # Synthetic test data: deliberately corrupt one copy.
    corrupt_file["body"] = corrupt_file["body"].replace('"500110 Hay",', '"500110 Hay"')
    payables_file = nested(
        report(
            "AP",
            "2026-03-10",
            section({"value": "Late"}, "DEEP", item("5", "10")),
            TOTAL_SECTION,
        ),
        2000,
    )
    rules = [rule("country", "any", "", "Canada", tenant="T")]
    source = landing(
        tmp_path,
        report_files=[valid_file, corrupt_file, payables_file],
        business_rules=rules,
    )
    output = Warehouse(spark, str(tmp_path / "out"))
    ledger_df = accounting.silver_profit_loss(spark, source, output.root)
    assert collect_sorted_rows(ledger_df, "leaf_no", "memo", "acc_id", "acc_num") == [
        (1, "first", "T7", "T500100"),
        (2, 'deep "]}', "T7", "T500110"),
        (3, "last", "T7", "T500100"),
        (4, 'deep "]}', None, "T500110"),
    ]
    assert collect_sorted_rows(
        output.read("findings/silver_profit_loss_unreadable"), "body"
    ) == [(corrupt_file["body"],)]
    assert collect_sorted_rows(
        accounting.aging_snapshots(spark, source), "age_bucket", "party_id"
    ) == [("Late", "T5")]
    assert collect_sorted_rows(
        quality.load_audit(spark, source).filter("source_name = 'PL'"),
        "unreadable",
        "records",
    ) == [(1, 4)]


def test_shallow_report_preserves_postings_of_supplied_reports(spark, tmp_path):
    files = read_supplied_table("report_files").to_pylist()
    rewritten_files = [file | {"body": shallow_report(file["body"])} for file in files]
    reference_tables = {
        name: read_supplied_table(name) for name in ("setup_lists", "business_rules")
    }
    source = landing(tmp_path, report_files=rewritten_files, **reference_tables)
    assert_matches_sql(
        Books(spark, source).fresh_ledger("PL"),
        "silver_profit_loss",
        get_data_dir("sf0.001"),
    )


def test_shallow_report_rewrites_valid_json_and_returns_invalid_json_unchanged():
    rng = random.Random(0)
    body = '{"Rows": {"Row": [{"a": [1.5, [], "]\\"", null]}, {}]}, "b": [true]}'
    for _ in range(5000):
        # Synthetic test data: deliberately mutate the body at a random offset.
        offset = rng.randrange(len(body) + 1)
        mutated = (
            body[:offset]
            + rng.choice(["", *'[]{},:" 1\\'])
            + body[offset + rng.randrange(3) :]
        )
        try:
            json.loads(mutated)
        except ValueError:
            assert shallow_report(mutated) == mutated
        else:
            assert shallow_report(mutated) != mutated


def test_parses_many_nested_sections_in_linear_time(spark, tmp_path):
    branch = section(
        None,
        section(
            None, section(None, section(FEED_HEADER, *[leaf("2026-01-02", "3")] * 10))
        ),
    )
    source = landing(
        tmp_path, report_files=[report("PL", "2026-01-01", *[branch] * 2000)]
    )
    start_time = time.monotonic()
    assert Books(spark, source).fresh_ledger("PL").count() == 20_000
    # Linear parsing takes seconds. An O(sections * leaves) implementation would take many minutes.
    assert time.monotonic() - start_time < 90


def test_maps_columns_by_layout_and_negates_us_expenses(spark, tmp_path):
    leading_cells = ["2026-01-01", "Bill", "12", ("Mill", "5")]
    trailing_cells = ["barley", ("Payables", "20"), "100.00", "x"]
    source = landing(
        tmp_path,
        report_files=[
            report(
                "PL",
                "2026-01-01",
                section(
                    FEED_HEADER,
                    data(
                        *leading_cells, ("North", "2"), ("Pens", "3"), *trailing_cells
                    ),
                ),
            ),
            report(
                "PL",
                "2026-01-01",
                section(
                    FEED_HEADER, data(*leading_cells, ("Pens", "3"), *trailing_cells)
                ),
                tenant="U",
            ),
            report(
                "PL",
                "2026-01-01",
                section(FEED_HEADER, data(*leading_cells, *trailing_cells)),
                tenant="V",
            ),
        ],
        setup_lists=[
            make_account("7", "500100", "Expense", tenant="U"),
            make_account("7", "500100", "Expense", tenant="U"),
        ],
        business_rules=[
            rule("layout", "any", "", "no_location", tenant="U"),
            rule("layout", "any", "", "no_location_class", tenant="V"),
            rule("country", "any", "", "USA", tenant="U"),
        ],
    )
    ledger_df = accounting.silver_profit_loss(spark, source)
    assert collect_sorted_rows(
        ledger_df,
        "tenant",
        "doc_number",
        "farm_id",
        "class_name",
        "memo",
        "balance",
        "amount_cad",
    ) == [
        ("T", "T-12", "T2", "Pens", "barley", None, 100),
        ("U", "U-12", None, "Pens", "barley", None, money("-135.67")),
        ("V", "V-12", None, None, "barley", None, 100),
    ]


def test_quarantines_malformed_rows_and_unreadable_files(spark, tmp_path):
    rows = [
        leaf("Beginning Balance", ""),
        leaf("0-00-00", "1"),
        leaf("2026-01-01", "#####"),
        leaf("2026-01-01", "5"),
    ]
    complete_file, truncated_file = (
        report("PL", "2026-01-01", section(FEED_HEADER, *rows)) for _ in range(2)
    )
    # Synthetic test data: deliberately truncate one file.
    truncated_file["body"] = truncated_file["body"][:-3]
    output = Warehouse(spark, str(tmp_path / "out"))
    ledger_df = accounting.silver_profit_loss(
        spark,
        landing(tmp_path, report_files=[complete_file, truncated_file]),
        output.root,
    )
    assert collect_sorted_rows(ledger_df, "leaf_no") == [(4,)]
    assert collect_sorted_rows(
        output.read("findings/silver_profit_loss_malformed"), "leaf_no", "problem"
    ) == [
        (2, "invalid date: 0-00-00"),
        (3, "invalid amount: #####"),
    ]
    assert collect_sorted_rows(
        output.read("findings/silver_profit_loss_unreadable"), "body"
    ) == [(truncated_file["body"],)]
    assert collect_sorted_rows(
        output.read("log/silver_profit_loss_files"), "postings", "malformed"
    ) == [(0, 0), (1, 2)]


def test_light_refresh_replaces_only_postings_from_each_tenants_batch_start(
    spark, tmp_path
):
    stored_postings = [
        make_posting("2023-05-05", "T7", 1, memo="old", country="USA"),
        make_posting("2026-01-05", "T7", 2, memo="before the batch"),
        make_posting("2026-02-05", "T7", 3, memo="deleted at the source"),
        make_posting("2026-02-05", "U7", 4, memo="other tenant", tenant="U"),
        make_posting("2026-02-05", "T7", 5, memo="other ledger", ledger="GL"),
    ]
    reports = [
        report(
            "PL", "2026-01-01", section(FEED_HEADER, leaf("2026-02-01", "6", "fresh"))
        ),
        report(
            "PL",
            "2025-07-01",
            section(FEED_HEADER, leaf("2025-07-01", "7", "too old for a light load")),
        ),
    ]
    source = landing(tmp_path, ledger_postings=stored_postings, report_files=reports)
    output_dir = str(tmp_path / "out")
    first_run_df = accounting.ledger_light_refresh(spark, source, output_dir)
    assert collect_sorted_rows(first_run_df, "amount") == [(1,), (2,), (4,), (5,), (6,)]

    rerun_df = accounting.ledger_light_refresh(spark, source, output_dir)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(first_run_df)
    assert sorted(rerun_df.inputFiles()) == sorted(first_run_df.inputFiles())

    restated_df = accounting.ledger_light_refresh(
        spark, source, output_dir, replace(DEFAULT_SETTINGS, fx_rate=Decimal("1.5"))
    )
    assert collect_sorted_rows(
        restated_df.filter("memo = 'old'"), "amount_cad", "fx_rate"
    ) == [(money("1.5"), money("1.5"))]
    assert sorted(restated_df.inputFiles()) == sorted(first_run_df.inputFiles())

    empty_batch_settings = replace(
        DEFAULT_SETTINGS, fx_rate=Decimal("1.5"), as_of=day("2028-01-01")
    )
    assert collect_sorted_rows(
        accounting.ledger_light_refresh(spark, source, output_dir, empty_batch_settings)
    ) == collect_sorted_rows(restated_df)


def test_rejects_stored_ledger_with_missing_column(spark, tmp_path):
    source = landing(
        tmp_path,
        ledger_postings=read_supplied_table("ledger_postings").drop_columns("memo"),
    )
    with pytest.raises(SchemaError, match="memo"):
        accounting.ledger_light_refresh(spark, source)


def test_extra_stored_column_is_rejected_by_merge_and_preserved_in_gold_ledger(
    spark, tmp_path
):
    stored_postings = read_supplied_table("ledger_postings")
    source = landing(
        tmp_path,
        ledger_postings=stored_postings.append_column(
            "approved by", stored_postings["tenant"]
        ),
    )
    with pytest.raises(SchemaError, match="approved by"):
        accounting.ledger_light_refresh(spark, source)
    output = Warehouse(spark, str(tmp_path / "out"))
    gold_df = finance.gold_ledger(spark, source, output.root)
    assert collect_sorted_rows(
        output.read("gold_ledger"), "row_id", "approved by"
    ) == collect_sorted_rows(gold_df, "row_id", "tenant")


def test_new_expense_account_flips_sign_of_existing_postings(spark, tmp_path):
    stored_postings = [
        make_posting("2023-05-05", "T7", 100),
        make_posting("2024-05-05", "T8", 1),
    ]
    source = landing(tmp_path, ledger_postings=stored_postings)
    output_dir = str(tmp_path / "out")
    before_df = accounting.ledger_light_refresh(spark, source, output_dir)
    assert collect_sorted_rows(before_df, "amount_adj") == [(1,), (100,)]
    write_landed_file(tmp_path, "setup_lists", [make_account("7", "500100", "Expense")])
    after_df = accounting.ledger_light_refresh(spark, source, output_dir)
    assert collect_sorted_rows(after_df, "amount_adj", "amount_cad") == [
        (-100, -100),
        (1, 1),
    ]
    assert [
        "ledger_year=2024" in file
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == [True]


def test_restatements_compare_only_extracted_quarters(spark, tmp_path):
    stored_postings = [
        make_posting("2026-01-05", "T7", 5, txn_id="T9"),
        make_posting("2026-03-05", "T7", 8, txn_id="T10"),
        make_posting("2025-12-31", "T7", 9, txn_id="T11"),
    ]
    reports = [
        report(
            "PL",
            "2026-01-01",
            section(FEED_HEADER, leaf("2026-01-05", "6")),
            leaf("2026-01-05", "1"),
        )
    ]
    changes_df = quality.ledger_restatements(
        spark, landing(tmp_path, ledger_postings=stored_postings, report_files=reports)
    )
    assert collect_sorted_rows(changes_df, "change_kind", "txn_id", "difference") == [
        ("added", "T9", 1),
        ("changed", "T9", 1),
        ("removed", "T10", -8),
    ]


def item(party_id, balance, due="2026-01-01"):
    return data(
        "2025-12-01",
        ("Bill", "1"),
        "",
        ("Mill", party_id),
        "North",
        due,
        "",
        "",
        balance,
    )


TOTAL_SECTION = section(None, item("total", "999"))


def test_aging_skips_total_section_and_rerun_overwrites_only_its_report_date(
    spark, tmp_path
):
    late_section = section(
        {"value": "Late"},
        item("5", "10"),
        section(None, item("nested", "1")),
        item("6", "#", due="soon"),
    )
    short_row_section = section({"value": "Current"}, data("2025-12-01"))
    output_dir = str(tmp_path / "out")
    files = [
        report("AP", "2026-03-09", late_section, short_row_section, TOTAL_SECTION),
        report("AR", "2026-03-09"),
    ]
    first_day_source = landing(tmp_path / "a", report_files=files)
    items_df = accounting.aging_snapshots(spark, first_day_source, output_dir)
    assert collect_sorted_rows(
        items_df,
        "item_no",
        "age_bucket",
        "party_id",
        "due_date",
        "past_due",
        "open_balance",
    ) == [
        (1, "Late", "T5", day("2026-01-01"), 0, 10),
        (2, "Late", "T6", None, 0, None),
        (3, "Current", None, None, None, None),
    ]
    second_day_source = landing(
        tmp_path / "b",
        report_files=[report("AP", "2026-03-10", late_section, TOTAL_SECTION)],
    )
    for _ in range(2):
        items_df = accounting.aging_snapshots(spark, second_day_source, output_dir)
    assert collect_sorted_rows(items_df.groupBy("report_date").count()) == [
        (day("2026-03-09"), 3),
        (day("2026-03-10"), 2),
    ]
    all_paid_source = landing(
        tmp_path / "c", report_files=[report("AP", "2026-03-10", TOTAL_SECTION)]
    )
    assert (
        collect_sorted_rows(
            accounting.aging_snapshots(spark, all_paid_source, output_dir),
            "report_date",
        )
        == [(day("2026-03-09"),)] * 3
    )


def test_top_open_balances_use_latest_snapshot_even_without_party_ids(spark, tmp_path):
    multi_party_section = section(
        {"value": "Late"},
        *[item(str(party), "5") for party in range(12)],
        item("", "900"),
    )
    reports = [
        report("AP", "2026-03-10", multi_party_section, TOTAL_SECTION),
        report("AR", "2026-03-09", multi_party_section, TOTAL_SECTION),
        report(
            "AR", "2026-03-10", section({"value": "Late"}, item("", "1")), TOTAL_SECTION
        ),
    ]
    top_balances_df = analysis.top_open_balances(
        spark, landing(tmp_path, report_files=reports)
    )
    expected_parties = sorted(f"T{party}" for party in range(12))[:10]
    assert collect_sorted_rows(top_balances_df, "report", "party_rank", "party_id") == [
        ("AP", n + 1, party) for n, party in enumerate(expected_parties)
    ]


def test_latest_aging_items_fall_back_to_older_snapshots_only_when_newer_are_empty(
    spark, tmp_path
):
    report_dates = [f"2026-03-0{day_of_month}" for day_of_month in range(1, 10)]
    late_section = section({"value": "Late"}, item("5", "10"))
    files = [
        report("AP", report_date, late_section, TOTAL_SECTION)
        for report_date in report_dates
    ]
    files += [
        report(
            "AR",
            report_date,
            *[late_section] * (report_date < "2026-03-09"),
            TOTAL_SECTION,
        )
        for report_date in report_dates
    ]
    books = Books(spark, landing(tmp_path, report_files=files))
    items_df = aging.get_latest_aging_items(
        books.aging_files, books.rules, DEFAULT_SETTINGS.fx_rate
    )
    assert collect_sorted_rows(items_df, "report", "report_date") == [
        ("AP", day("2026-03-09")),
        ("AR", day("2026-03-08")),
    ]


def make_fx_quote(timestamp, provider_rank, rate, pair="USDCAD"):
    quoted_at = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    provider_fields = {"provider": f"p{provider_rank}", "provider_rank": provider_rank}
    return {
        "pair": pair,
        **provider_fields,
        "quoted_at": quoted_at,
        "rate": money(rate),
    }


def test_fx_rates_fall_back_by_provider_rank_then_to_last_valid_rate(spark, tmp_path):
    quotes = [
        make_fx_quote("2026-03-01T09:00", 1, None),
        make_fx_quote("2026-03-02T09:00", 1, "1.30"),
        make_fx_quote("2026-03-02T17:00", 1, "3.0"),
        make_fx_quote("2026-03-02T08:00", 2, "1.36"),
        make_fx_quote("2026-03-04T09:00", 1, "0.5"),
        make_fx_quote("2026-03-04T09:00", 1, "0", pair="EURCAD"),
    ]
    write_landed_file(tmp_path, "fx_quotes", quotes + quotes)
    output = Warehouse(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        accounting.fx_rate_selection(spark, str(tmp_path), output.root)
    ) == [
        ("EURCAD", day("2026-03-04"), None, "stored"),
        ("USDCAD", day("2026-03-01"), DEFAULT_SETTINGS.fx_rate, "stored"),
        ("USDCAD", day("2026-03-02"), money("1.36"), "p2"),
        ("USDCAD", day("2026-03-03"), money("1.36"), "stored"),
        ("USDCAD", day("2026-03-04"), money("1.36"), "stored"),
    ]
    assert collect_sorted_rows(
        output.read("fx_last_good"), "pair", "rate", "source"
    ) == [("USDCAD", money("1.36"), "p2")]
    assert output.read("findings/rejected_fx_quotes").count() == 4


def test_aging_movements_compare_consecutive_snapshots(spark, tmp_path):
    def make_snapshot(report_date, **balances):
        rows = [
            data("2025-12-01", ("Bill", txn_id), *[""] * 6, balance)
            for txn_id, balance in balances.items()
        ]
        return report(
            "AP", report_date, section({"value": "Late"}, *rows), TOTAL_SECTION
        )

    files = [
        make_snapshot("2026-03-01", a="9", b="5"),
        make_snapshot("2026-03-04", a="4", b="5"),
        make_snapshot("2026-03-05", c="1"),
    ]
    # Synthetic test data: an empty snapshot, and a date whose only landed file is truncated.
    files += [make_snapshot("2026-03-06"), make_snapshot("2026-03-02") | {"body": "{"}]
    movements_df = analysis.aging_movements(
        spark, landing(tmp_path, report_files=files)
    )
    assert collect_sorted_rows(
        movements_df, "to_date", "txn_id", "movement", "balance_before", "balance_after"
    ) == [
        (day("2026-03-04"), "Ta", "changed", 9, 4),
        (day("2026-03-05"), "Ta", "closed", 4, 0),
        (day("2026-03-05"), "Tb", "closed", 5, 0),
        (day("2026-03-05"), "Tc", "opened", 0, 1),
        (day("2026-03-06"), "Tc", "closed", 1, 0),
    ]


def test_trial_balance_carries_forward_through_months_without_postings(spark, tmp_path):
    entries = [
        ("2025-01-31", "T1", 10),
        ("2025-03-01", "T1", None),
        ("2025-03-01", "T1", -4),
        ("2025-04-30", "T2", 1),
    ]
    source = landing(
        tmp_path,
        ledger_postings=[make_posting(*entry, ledger="GL") for entry in entries],
    )
    assert collect_sorted_rows(
        analysis.account_month_balances(spark, source).drop("tenant")
    ) == [
        ("T1", day("2025-01-01"), 1, 0, 10, 10),
        ("T1", day("2025-02-01"), 0, 10, 0, 10),
        ("T1", day("2025-03-01"), 2, 10, -4, 6),
        ("T1", day("2025-04-01"), 0, 6, 0, 6),
        ("T2", day("2025-04-01"), 1, 0, 1, 1),
    ]


def test_flags_only_outliers_beyond_ten_times_spread_in_accounts_with_enough_postings(
    spark, tmp_path
):
    amounts_by_account = {
        "Tbusy": [9] * 9 + [10] * 3 + [11] * 7 + [20, "-20.01", 0, None],
        "Tquiet": [9, 10, 11] * 6 + [999],
        "Tconstant": [10] * 30 + [999],
    }
    postings = [
        make_posting("2025-01-01", acc_id, amount)
        for acc_id, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    anomalies_df = analysis.posting_anomalies(
        spark, landing(tmp_path, ledger_postings=postings)
    )
    assert collect_sorted_rows(
        anomalies_df, "acc_id", "amount", "median_size", "spread"
    ) == [("Tbusy", money("-20.01"), 10.0, 1.0)]
