"""Tests for atomic table publishing."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallybarn.operators.lineage import (
    CHECKPOINT_DIR_KEY,
    discard,
    materialize,
    create_scratch_dir,
)
from tallybarn.sources.warehouse import Warehouse, in_partitions
from tallybarn.storage import Storage
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def table(spark, values):
    return spark.sql(f"VALUES {values} AS t (year, key, value)")


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers",
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id"),
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_table_can_be_rebuilt_from_itself_without_affecting_existing_readers(
    spark, warehouse
):
    before_df = warehouse.replace("numbers", spark.range(2), stamp="first")
    after_df = warehouse.replace(
        "numbers", before_df.selectExpr("id + 10 AS id"), stamp="second"
    )
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert warehouse.stamp("numbers") == "second"
    [superseded_dir] = warehouse.superseded("numbers")
    assert all(Path(superseded_dir).name in file for file in before_df.inputFiles())


def test_partitions_are_replaced_kept_or_cleared(spark, warehouse):
    warehouse.replace(
        "years",
        table(spark, "(1, 'a', 'old'), (2, 'b', 'old'), (3, 'c', 'old')"),
        ["year", "key"],
    )
    result_df = warehouse.replace_partitions(
        "years", table(spark, "(2, 'b', 'new')"), ["year", "key"], cleared=[3]
    )
    assert collect_sorted_rows(result_df) == [(1, "a", "old"), (2, "b", "new")]


def test_partition_values_round_trip_unchanged(spark, warehouse):
    df = table(spark, "(1, '007', 'x'), (2, 'a/b [c] *{d}', 'y'), (3, NULL, 'z')")
    assert collect_sorted_rows(
        warehouse.replace("odd_names", df, ["key"])
    ) == collect_sorted_rows(df)


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    df = table(spark, "(1, 'a', 'x')")
    empty_df = warehouse.replace("years", df.limit(0), ["year"])
    assert (empty_df.dtypes, empty_df.count()) == (df.dtypes, 0)
    with pytest.raises(FileNotFoundError):
        warehouse.read("never_published")


def test_multi_table_commit_is_atomic_and_restart_reuses_staged_writes(
    spark, warehouse
):
    def get_committed_counts():
        return [
            df.count()
            for df in Warehouse(spark, warehouse.root).read_together(
                "ledger", "statement"
            )
        ]

    for name in ("ledger", "statement"):
        warehouse.replace(name, spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.together():
        staged_df = warehouse.replace("ledger", spark.range(2), stamp="new")
        assert (warehouse.read("ledger").count(), get_committed_counts()) == (2, [1, 1])
        warehouse.replace("statement", spark.range(2 // 0))
    assert get_committed_counts() == [1, 1] and warehouse.superseded("ledger") == []

    with warehouse.together():
        assert warehouse.resume("ledger", "other") is None
        assert warehouse.resume("ledger", "new").inputFiles() == staged_df.inputFiles()
        with warehouse.together():
            warehouse.replace("statement", spark.range(2))
        assert get_committed_counts() == [1, 1]
    assert get_committed_counts() == [2, 2]

    with warehouse.together():
        for name in ("ledger", "statement"):
            warehouse.replace(name, spark.range(3))
        warehouse.hold_back("statement")
    assert get_committed_counts() == [3, 2]


def test_multi_table_read_is_consistent_during_concurrent_commit(
    spark, warehouse, monkeypatch
):
    reader = Warehouse(spark, warehouse.root)
    transaction = ExitStack()
    for num_rows in (1, 2):
        for name in ("ledger", "statement"):
            warehouse.replace(name, spark.range(num_rows))
        transaction.enter_context(warehouse.together())
    monkeypatch.setattr(
        reader,
        "_current",
        lambda name, original=reader._current: (original(name), transaction.close())[0],
    )
    assert [df.count() for df in reader.read_together("ledger", "statement")] == [2, 2]


def test_refresh_rebuilds_only_changed_partitions_and_drops_those_without_source(
    spark, warehouse
):
    def refresh(fingerprints):
        def build_partitions(years):
            build_calls.append(years)
            return df.filter(df.year.isin(years))

        return collect_sorted_rows(
            warehouse.refresh_partitions(
                "years", build_partitions, ["year"], fingerprints
            ),
            "year",
        )

    df = table(spark, "(1, 'a', 'x'), (2, 'b', 'x'), (3, 'c', 'x')")
    build_calls = []
    assert refresh({1: "a", 2: "a", 3: "a", 4: "gives no rows"}) == [(1,), (2,), (3,)]
    assert (
        refresh({1: "a", 2: "b", 4: "gives no rows"})
        == refresh({1: "a", 2: "b"})
        == [(1,), (2,)]
    )
    assert build_calls == [[1, 2, 3, 4], [2]]
    assert "PartitionFilters: [(concat_ws" in get_physical_plan(
        warehouse.read("years").filter(in_partitions(["year=1/"]))
    )


def test_report_stores_all_findings_and_logs_a_sample(spark, warehouse, caplog):
    assert warehouse.report("many", spark.range(50)).count() == 50
    assert (
        len([record for record in caplog.records if record.levelname == "WARNING"]) == 6
    )


def test_only_failed_check_rows_count_as_findings(spark, warehouse):
    for check_results, has_findings in (("(true)", False), ("(true), (false)", True)):
        warehouse.report("check", spark.sql(f"VALUES {check_results} AS t (passed)"))
        assert warehouse.found("check") is has_findings


def test_version_file_is_never_overwritten(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    storage.create_text(path, "première")
    with pytest.raises(FileExistsError):
        storage.create_text(path, "second")
    assert storage.read_text(path) == "première"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_scratch_tables_can_be_discarded(spark, warehouse):
    dfs = [materialize(spark.range(1)), warehouse.replace("kept", spark.range(1))]
    for df in dfs:
        discard(df)
    assert [
        Storage(spark, warehouse.root).exists(df.inputFiles()[0]) for df in dfs
    ] == [False, True]
