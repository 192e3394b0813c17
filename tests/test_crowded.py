"""Tests that directories with many files are listed and read on executors, matching Spark's native file source."""

import gzip

import pytest

from tallybarn.accounting.ledgers import in_light_load
from tallybarn.sources import crowded, files
from tallybarn.sources.exports import number_lines
from tallybarn.storage import Storage
from tests.support import day, collect_sorted_rows


def write(root, contents_by_path):
    for path, content in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def get_driver_listed_files(df, folder):
    return [path for path in df.inputFiles() if f"/{folder.name}/" in path]


@pytest.fixture
def crowd(monkeypatch):
    """Return a function that forces distributed file listing for all subsequent reads."""
    return lambda: monkeypatch.setattr(crowded, "MAX_DRIVER_LISTING", 0)


@pytest.fixture
def remote(monkeypatch):
    """Treat every directory as remote storage accessible only through Hadoop."""
    monkeypatch.setattr(Storage, "mounted_path", lambda self, path: None)


def test_remote_pages_are_listed_and_read_in_batches(spark, tmp_path, remote):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    cores = sc.defaultParallelism
    tracker = sc.statusTracker()
    page_ids = range(100 * cores)
    write(
        tmp_path,
        {
            f"tenant=T/entity=Item/pulled_on=2026-03-09/page_id={n}/part-0.txt": f"[{n}]"
            for n in page_ids
        },
    )
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        pages_df = files.read_pages(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(pages_df, "page_id", "body") == [
        (n, f"[{n}]") for n in page_ids
    ]
    listing_stages = [
        stage
        for job in tracker.getJobIdsForGroup(str(tmp_path))
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in listing_stages] == [
        4 * cores
    ]
    assert pages_df.rdd.getNumPartitions() <= cores + 1
    assert spark.conf.getAll == original_conf


def test_remote_read_respects_session_config_and_prunes_partitions(
    spark, tmp_path, remote
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    write(
        tmp_path,
        {
            f"tenant=T/entity=Item/pulled_on=2026-03-09/{n}.json": "[]"
            for n in range(40)
        },
    )
    write(
        tmp_path,
        {(pruned_path := "tenant=U/entity=Item/pulled_on=2026-03-09/40.json"): "[]"},
    )
    pages_df = files.read_pages(session, str(tmp_path)).filter("tenant = 'T'")
    (tmp_path / pruned_path).unlink()
    assert collect_sorted_rows(pages_df, "page_id") == [(n,) for n in range(40)]
    assert pages_df.rdd.getNumPartitions() == 40
    pages_df.createTempView("pages")
    assert session.catalog.tableExists("pages")


def test_many_small_reports_use_few_partitions_and_avoid_driver_listing(
    spark, tmp_path
):
    write(
        tmp_path,
        {
            f"tenant=T/report=PL/report_date=2026-01-01/{n}.json": f"[{n}]"
            for n in range(2500)
        },
    )
    reports_df = files.read_reports(spark, str(tmp_path))
    assert not get_driver_listed_files(reports_df, tmp_path)
    assert reports_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(reports_df, "file_id", "body") == [
        (n, f"[{n}]") for n in range(2500)
    ]


def test_distributed_read_matches_native_reader_on_edge_case_paths_and_contents(
    spark, tmp_path, crowd
):
    partition_path = "report=PL/report_date=2026-01-01"
    # The invalid bytes and unrelated files are synthetic test data.
    contents_by_path = {
        f"tenant=007/{partition_path}/1.json": "\ufeff{é}\r\n\n",
        f"tenant=a%2Fb c+d%25/{partition_path}/2.json": b"\xff\x00",
        f"tenant=100%/{partition_path}/3.json": "three",
        "tenant=__HIVE_DEFAULT_PARTITION__/report=GL/report_date=__HIVE_DEFAULT_PARTITION__/4.json": "four",
        f"tenant=007/{partition_path}/5.json": "",
        f"tenant=007/{partition_path}/.6.json": "hidden",
        f"tenant=007/{partition_path}/notes.json": "not a report",
        f"tenant=007/{partition_path}/part-7._COPYING_": "half",
        f"_temporary/tenant=007/{partition_path}/8.json": "uncommitted",
    }
    folder = write(tmp_path / "landed files", contents_by_path)
    native_df = files.read_reports(spark, folder)
    crowd()
    distributed_df = files.read_reports(spark, folder)
    assert get_driver_listed_files(native_df, tmp_path) and not get_driver_listed_files(
        distributed_df, tmp_path
    )
    assert distributed_df.dtypes == native_df.dtypes
    actual, expected = (
        collect_sorted_rows(df.selectExpr("* EXCEPT (body)", "hex(body)"))
        for df in (distributed_df, native_df)
    )
    assert actual == expected
    assert [row[:2] for row in actual] == [
        (1, "007"),
        (2, "a/b c+d%"),
        (3, "100%"),
        (4, None),
    ]


def test_light_load_prunes_files_from_older_quarters(spark, tmp_path, crowd):
    old_path = "tenant=T/report=PL/report_date=2025-04-01/1.json"
    new_path = "tenant=T/report=PL/report_date=2026-01-01/2.json"
    crowd()
    reports_df = files.read_reports(
        spark, write(tmp_path, {old_path: "old", new_path: "new"})
    )
    (tmp_path / old_path).unlink()
    assert collect_sorted_rows(
        reports_df.filter(in_light_load("report_date", day("2026-03-10"))), "body"
    ) == [("new",)]


def test_gzip_files_are_decompressed_with_distributed_listing(spark, tmp_path, crowd):
    crowd()
    write(
        tmp_path,
        {
            "tenant=T/report=PL/report_date=2026-01-01/file_id=1/part-0.txt.gz": gzip.compress(
                b"{}"
            )
        },
    )
    assert collect_sorted_rows(
        files.read_reports(spark, str(tmp_path)), "file_id", "body"
    ) == [(1, "{}")]


@pytest.mark.parametrize("split_bytes", [1, 7, 1 << 20])
def test_export_line_numbers_are_independent_of_split_size(
    spark, tmp_path, crowd, monkeypatch, split_bytes
):
    lines = "".join(
        f"{n},Blé {'x' * n}" + ("\r\n", "\n\n", "\n\r\n")[n % 3] for n in range(20)
    )
    contents_by_path = {
        "landed_at=1000/long.csv": f"\ufeffload_id,crop\r\n{lines}20,Rye",
        "landed_at=2000/long.csv": "load_id\n9\n",
        "landed_at=3000/file_name=a%2Fb/part-0.txt": "\nload_id\n1\n",
        "loads 1+2 (100%).csv": "load_id\n5\n\n",
        "empty.csv": "",
        "notes.txt": "load_id\n6",
    }
    folder = write(tmp_path, contents_by_path)
    expected = [
        collect_sorted_rows(df)
        for df in number_lines(files.read_export_lines(spark, folder), spark)
    ]
    whole_file_rows = collect_sorted_rows(files.read_exports(spark, folder))
    crowd()
    monkeypatch.setattr(crowded, "SPLIT_BYTES", split_bytes)
    lines_df = files.read_export_lines(spark, folder)
    assert not get_driver_listed_files(lines_df, tmp_path)
    assert [
        collect_sorted_rows(df) for df in number_lines(lines_df, spark)
    ] == expected and list(map(len, expected)) == [4, 24]
    assert collect_sorted_rows(files.read_exports(spark, folder)) == whole_file_rows
