"""Tests for file pruning: ledger jobs read only the landed files of the fiscal years they rebuild."""

import os
from dataclasses import replace
from decimal import Decimal

import pytest

from tallybarn.plans.finance import gold_ledger, monthly_actuals
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    write_landed_file,
    collect_sorted_rows,
    write_minimal_sources,
)
from tests.test_restatements import list_table_files, extract_partitions, make_sale

FX_RATE_TWO_SETTINGS = replace(DEFAULT_SETTINGS, fx_rate=Decimal(2))


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def corrupt_files(source_dir):
    """Corrupt the ledger files, preserving size and mtime, so that any job that reads their rows fails."""
    for file in (source_dir / "ledger_postings.parquet").iterdir():
        file_stat = file.stat()
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_new_file_and_fx_rate_change_do_not_scan_other_years(spark, tmp_path, output):
    source_dir = tmp_path / "landed 100%"
    source = write_minimal_sources(
        source_dir,
        ledger_postings=[make_sale("2023-02-01", 1), make_sale("2024-02-01", 2)],
    )
    write_landed_file(
        source_dir, "ledger_postings", [make_sale("2025-02-01", 64, ledger="GL")]
    )
    monthly_actuals(spark, source, output.root)
    files_before = list_table_files(output, ["monthly_actuals"])

    corrupt_files(source_dir)
    write_landed_file(source_dir, "ledger_postings", [make_sale("2024-11-01", 4)])
    totals_df = monthly_actuals(spark, source, output.root, FX_RATE_TWO_SETTINGS)
    assert collect_sorted_rows(totals_df, "fiscal_year", "amount_cad") == [
        (2023, 2),
        (2024, 4),
        (2025, 8),
    ]
    assert extract_partitions(
        list_table_files(output, ["monthly_actuals"]) ^ files_before
    ) == {"monthly_actuals/fiscal_year=2025"}

    write_landed_file(source_dir, "ledger_postings", [make_sale("2023-02-02", 8)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        monthly_actuals(spark, source, output.root)
    assert collect_sorted_rows(output.read("monthly_actuals")) == collect_sorted_rows(
        totals_df
    )


def test_moved_postings_trigger_no_rebuild_and_years_without_files_are_dropped(
    spark, tmp_path, output
):
    unchanged = [make_sale("2023-02-01", 1), make_sale("2023-03-01", 2)]
    updated = make_sale("2024-02-01", 4)
    deleted = make_sale("2025-02-01", 8)
    gold_ledger(
        spark,
        write_minimal_sources(
            tmp_path / "first", ledger_postings=[*unchanged, updated, deleted]
        ),
        output.root,
    )
    tables = ("gold_ledger", "monthly_actuals")
    files_before = list_table_files(output, tables)

    source = write_minimal_sources(tmp_path / "second", ledger_postings=unchanged[:1])
    write_landed_file(
        tmp_path / "second",
        "ledger_postings",
        [unchanged[1], updated | {"amount": Decimal(5)}],
    )
    assert_matches_sql(
        monthly_actuals(spark, source, output.root), "monthly_actuals", source
    )
    assert_matches_sql(gold_ledger(spark, source, output.root), "gold_ledger", source)
    changed_partitions = {
        f"{table}/fiscal_year={year}" for table in tables for year in (2024, 2025)
    }
    assert (
        extract_partitions(list_table_files(output, tables) ^ files_before)
        == changed_partitions
    )


def test_incremental_run_matches_full_rebuild_for_empty_and_supplied_ledgers(
    spark, tmp_path, output
):
    for source in (write_minimal_sources(tmp_path), get_data_dir("sf0.001")):
        assert_matches_sql(
            monthly_actuals(spark, source, output.root), "monthly_actuals", source
        )
