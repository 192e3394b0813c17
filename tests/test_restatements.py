"""Tests that new reports, FX rates and rules rewrite only affected partitions and match a full rebuild."""

import re
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tallybarn.accounting.ledgers import merged_to_landed_schema
from tallybarn.plans.books import Books
from tallybarn.plans.refresh import daily_close_run
from tallybarn.plans.restatements import quarter_backfill_run, rate_change_run
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    day,
    write_landed_file,
    make_posting,
    collect_sorted_rows,
    rule,
    sheet,
    write_minimal_sources,
)
from tests.test_ledgers import leaf, report, section

SALES_HEADER = {"value": "400000 Sales", "id": "sales"}
YEAR_PARTITIONED_TABLES = ("merged_ledgers", "gold_ledger", "monthly_actuals")
USA_COUNTRY_RULE = rule("country", "any", "", "USA", tenant="T")


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def make_sale(txn_date, amount, **overrides):
    defaults = {"acc_num": "T400000", "location_name": "North", "country": "USA"}
    return make_posting(txn_date, "Tsales", amount, **defaults | overrides)


def make_sales_report(txn_date, *amounts, tenant="T"):
    leaves = [leaf(txn_date, str(amount)) for amount in amounts]
    return report("PL", "2026-01-01", section(SALES_HEADER, *leaves), tenant=tenant)


def make_fx_quote(day_of_march, rate):
    quoted_at = datetime(2026, 3, day_of_march, tzinfo=UTC)
    return {
        "pair": "USDCAD",
        "provider": "bank",
        "provider_rank": 1,
        "quoted_at": quoted_at,
        "rate": Decimal(rate),
    }


def list_table_files(warehouse, tables):
    return {file for table in tables for file in warehouse.read(table).inputFiles()}


def extract_partitions(files):
    return {re.sub(r".*/(\w+)/data/[^/]+(.*)/.*", r"\1\2", file) for file in files}


def test_quarter_backfill_replaces_only_target_tenant_postings_and_year_partitions(
    spark, tmp_path, output, monkeypatch
):
    stored_postings = [
        make_sale("2023-02-01", 1),
        make_sale("2024-04-01", 2, location_name="Closed"),
        make_sale("2024-06-30", 4),
        make_sale("2024-06-30", 8, tenant="U"),
        make_sale("2024-07-01", 16),
        make_sale("2024-12-31", 32),
    ]
    reports = [
        make_sales_report("2024-06-02", 64, 64),
        make_sales_report("2024-10-01", 128),
    ]
    reports += [make_sales_report("2024-06-03", 9, tenant="U")]
    tenant_override = rule(
        "ledger_override", "equals", "North", "U", set_field="tenant"
    )
    source = write_minimal_sources(
        tmp_path,
        [USA_COUNTRY_RULE, tenant_override],
        ledger_postings=stored_postings,
        report_files=reports,
    )
    quarter_backfill_run(spark, source, output.root, quarters=[])
    files_before = list_table_files(output, YEAR_PARTITIONED_TABLES)

    def fail_on_monthly_actuals(
        warehouse, name, rows, *args, original_publish=Warehouse._publish
    ):
        assert name != "monthly_actuals" or rows.isEmpty(), "stopped on purpose"
        return original_publish(warehouse, name, rows, *args)

    backfill_kwargs = {"quarters": [day("2024-05-20")], "tenants": ["T"]}
    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="on purpose"
    ):
        patch.setattr(Warehouse, "_publish", fail_on_monthly_actuals)
        quarter_backfill_run(spark, source, output.root, **backfill_kwargs)
    assert list_table_files(output, YEAR_PARTITIONED_TABLES) == files_before

    changes_df = quarter_backfill_run(
        spark, source, output.root, **backfill_kwargs
    ).filter("NOT amount_before <=> amount_after")
    assert collect_sorted_rows(
        changes_df, "month_name", "postings_before", "postings_after"
    ) == [("April", 1, 0), ("June", 2, 3)]
    assert collect_sorted_rows(output.read("gold_ledger"), "amount") == [
        (1,),
        (8,),
        (16,),
        (32,),
        (64,),
        (64,),
    ]
    assert extract_partitions(
        list_table_files(output, YEAR_PARTITIONED_TABLES) ^ files_before
    ) == {
        "merged_ledgers/ledger=PL/ledger_year=2024",
        "gold_ledger/fiscal_year=2024",
        "monthly_actuals/fiscal_year=2024",
    }
    log_df = output.read("log/restated_slices").select(
        "tenant", "quarter_start", "postings_replaced", "postings_added"
    )
    assert collect_sorted_rows(log_df) == [("T", day("2024-04-01"), 2, 2)]


def test_quarter_backfill_is_order_independent_and_idempotent(spark, tmp_path, output):
    stored_postings = [make_sale("2024-06-30", 4), make_sale("2024-12-31", 32)]
    reports = [
        make_sales_report("2024-06-02", 64),
        make_sales_report("2024-10-01", 128),
    ]
    source = write_minimal_sources(
        tmp_path,
        [USA_COUNTRY_RULE],
        ledger_postings=stored_postings,
        report_files=reports,
    )
    for _ in range(2):
        quarters = [day("2024-04-01"), day("2024-10-01")]
        result_df = quarter_backfill_run(spark, source, output.root, quarters=quarters)
        assert_matches_sql(result_df, "quarter_backfill_run", source)
    assert collect_sorted_rows(
        output.read("monthly_actuals"), "fiscal_year", "month_name"
    ) == [(2024, "June"), (2024, "October")]


def test_rate_change_rewrites_no_files_and_rule_change_rebuilds_all_years(
    spark, tmp_path, output
):
    stored_postings = [
        make_sale("2023-02-01", "0.01"),
        make_sale("2023-02-02", 1, country="Canada"),
        make_posting("2024-02-01", "Tgoods", 2),
    ]
    source = write_minimal_sources(
        tmp_path,
        ledger_postings=stored_postings,
        fx_quotes=[make_fx_quote(1, "1.234567")],
    )
    rate_change_run(spark, source, output.root)
    files_before = list_table_files(output, YEAR_PARTITIONED_TABLES)
    write_landed_file(tmp_path, "fx_quotes", [make_fx_quote(2, "2")])
    assert collect_sorted_rows(
        rate_change_run(spark, source, output.root), "amount_before", "amount_after"
    ) == [
        (Decimal("1.01234567"), Decimal("1.02")),
        (2, 2),
    ]
    assert list_table_files(output, YEAR_PARTITIONED_TABLES) == files_before

    write_landed_file(
        tmp_path, "business_rules", [rule("ledger_location", "any", "", "South")]
    )
    assert (
        collect_sorted_rows(
            rate_change_run(spark, source, output.root), "location_name"
        )
        == [("South",)] * 2
    )


def test_daily_close_with_new_rate_and_report_preserves_prior_year_partitions(
    spark, tmp_path, output
):
    source = write_minimal_sources(
        tmp_path,
        [USA_COUNTRY_RULE, rule("mixed_site", "equals", "North", "North")],
        ledger_postings=[
            make_sale("2023-02-01", 1),
            make_sale("2024-02-01", 2, location_name="South"),
        ],
        report_files=[
            make_sales_report("2025-10-02", 4),
            make_sales_report("2026-01-02", 8),
        ],
        input_sheets=sheet(
            "herd", ["Location", "2026-Feb"], ["North (CC)", "1"], ["North (HD)", "730"]
        ),
        fx_quotes=[make_fx_quote(1, "1.3")],
    )
    tables = (
        *YEAR_PARTITIONED_TABLES,
        "allocated_ledger",
        "labour_hours",
        "gold_accounts",
    )
    daily_close_run(spark, source, output.root)
    files_before = list_table_files(output, tables)
    write_landed_file(tmp_path, "fx_quotes", [make_fx_quote(11, "1.411111")])
    write_landed_file(tmp_path, "report_files", [make_sales_report("2026-03-11", 16)])
    next_day_settings = replace(DEFAULT_SETTINGS, as_of=day("2026-03-11"))
    daily_close_run(spark, source, output.root, next_day_settings)
    rewritten_partitions = {
        partition
        for partition in extract_partitions(
            list_table_files(output, tables) ^ files_before
        )
        if "legs=added" not in partition
    }
    assert rewritten_partitions == {
        "merged_ledgers/ledger=PL/ledger_year=2026",
        "gold_ledger/fiscal_year=2026",
        "monthly_actuals/fiscal_year=2026",
        "allocated_ledger/fiscal_year=2026/legs=original",
    }

    rebuilt_books = Books(
        spark, source, replace(next_day_settings, fx_rate=Decimal("1.411111"))
    )
    rebuilt_books.stored_postings = merged_to_landed_schema(
        output.read("merged_ledgers")
    ).drop("ledger_year")
    assert rebuilt_books.allocated_ledger.filter("leg > 0").count() == 12
    for table in (
        "gold_ledger",
        "allocated_ledger",
        "monthly_actuals",
        "income_statement",
    ):
        full_rebuild_df = getattr(rebuilt_books, table)
        incremental_df = output.read(table)
        assert sorted(incremental_df.dtypes) == sorted(full_rebuild_df.dtypes)
        assert collect_sorted_rows(
            incremental_df, *full_rebuild_df.columns
        ) == collect_sorted_rows(full_rebuild_df)
