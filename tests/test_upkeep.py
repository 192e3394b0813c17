"""Tests for file compaction and snapshot retention."""

from datetime import timedelta
from pathlib import Path

import pytest

from tallybarn.cli import main
from tallybarn.sources.upkeep import RetentionPolicy, compact, expire_snapshots
from tallybarn.sources.warehouse import Warehouse
from tests.support import day, landing, page, collect_sorted_rows

AS_OF = day("2026-03-10")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def make_skewed_partitions_df(spark):
    """Return a DataFrame whose 16 Spark partitions each hold rows for one large and two small table partitions."""
    return spark.range(0, 32_000, 1, 16).selectExpr(
        "int(least(id % 100, 2)) AS part", "sha2(string(id), 256) AS value"
    )


def test_retention_keeps_daily_then_month_end_then_year_end_snapshots():
    snapshot_dates = [AS_OF - timedelta(days=age) for age in range(900)]
    expected_dates = [
        "2024-12-31",
        "2025-12-31",
        "2026-02-28",
        "2026-03-09",
        "2026-03-10",
    ]
    assert RetentionPolicy(days=2, months=2, years=3).kept(
        snapshot_dates, AS_OF
    ) == set(map(day, expected_dates))
    assert RetentionPolicy(days=0, months=0, years=0).kept(
        snapshot_dates[500:], AS_OF
    ) == {snapshot_dates[500]}


def test_snapshots_expire_per_series_without_modifying_data_files(
    spark, warehouse, capsys
):
    df = spark.sql(
        "SELECT report, date(day) AS report_date, 1 AS n FROM VALUES "
        "('AP', '2025-05-01'), ('AP', '2025-05-02'), ('AR', '2025-05-01') AS t (report, day)"
    )
    before_df = warehouse.replace("aging", df, ["report", "report_date"])
    expired = expire_snapshots(warehouse, "aging", RetentionPolicy(), AS_OF)
    assert expired == ["report=AP/report_date=2025-05-01/"]
    assert (warehouse.read("aging").count(), before_df.count()) == (2, 3)
    main(["superseded", "aging", "--output", warehouse.root])
    superseded_files = [
        file
        for folder in capsys.readouterr().out.split()
        for file in Path(folder).rglob("*.parquet")
    ]
    assert [expired[0] in str(file) for file in superseded_files] == [True]
    warehouse.replace("plain", df)
    with pytest.raises(ValueError, match="snapshots"):
        expire_snapshots(warehouse, "plain", RetentionPolicy(), AS_OF)


def test_upkeep_run_lists_expired_snapshots_and_preserves_current_table(
    spark, tmp_path, capsys
):
    pages = [page("Item", f"2025-{month}-10", [{"Id": "1"}]) for month in (10, 11, 12)]
    source = landing(tmp_path, entity_pages=pages)
    output = Warehouse(spark, str(tmp_path / "out"))
    main(
        [
            "run",
            "snapshot_upkeep_run",
            "--source",
            source,
            "--output",
            output.root,
            "--keep-months",
            "5",
        ]
    )
    assert [
        "2025-10-01" in line
        for line in capsys.readouterr().out.splitlines()
        if "false" in line
    ] == [True]
    assert [
        output.read(name).count() for name in ("dim_item_snapshots", "dim_item")
    ] == [2, 1]


def test_snapshot_file_count_is_independent_of_task_count(spark, warehouse):
    df = make_skewed_partitions_df(spark)
    warehouse.replace_snapshots("snapshots", df, df.select("part"))
    assert [num_files for num_files, _ in warehouse.sizes("snapshots").values()] == [
        1,
        1,
        1,
    ]


def test_compaction_uses_target_file_size_and_preserves_data_and_metadata(
    spark, warehouse
):
    view_sql = "SELECT part, upper(value) AS value FROM {stored}"
    target_bytes = 600_000
    before_df = warehouse.replace(
        "t", make_skewed_partitions_df(spark), ["part"], "stamp", view_sql
    )
    lineage = warehouse.lineage("t")
    assert (
        len(before_df.inputFiles()) == 48
        and len(compact(warehouse, "t", target_bytes)) == 3
    )
    assert [
        num_files - size // target_bytes
        for num_files, size in warehouse.sizes("t").values()
    ] == [1, 1, 1]
    assert collect_sorted_rows(warehouse.read("t")) == collect_sorted_rows(before_df)
    assert (warehouse.stamp("t"), warehouse.lineage("t")) == ("stamp", lineage)
    assert compact(warehouse, "t", target_bytes) == []


def test_compacts_unpartitioned_table(spark, warehouse):
    warehouse.replace("t", make_skewed_partitions_df(spark))
    assert compact(warehouse, "t") == [""]
    assert (len(warehouse.read("t").inputFiles()), warehouse.read("t").count()) == (
        1,
        32_000,
    )
