"""Tests that streaming jobs match batch results regardless of arrival order, batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallybarn.catalog import discover_jobs
from tallybarn.sources.exports import number_lines
from tallybarn.sources.warehouse import Warehouse
from tallybarn.streaming import deliveries
from tallybarn.streaming.banking import stream_bank_matching
from tallybarn.streaming.deliveries import watch_load_exports
from tallybarn.streaming.documents import stream_document_upsert
from tallybarn.streaming.timesheets import stream_timesheet_weeks
from tests.support import (
    assert_matches_sql,
    day,
    make_document,
    write_landed_file,
    landing,
    line,
    make_posting,
    collect_sorted_rows,
    write_minimal_sources,
    read_supplied_table,
    make_timesheet,
)

STREAMED_TABLES = {
    "stream_delivery_loads": ["load_exports"],
    "stream_timesheet_weeks": ["timesheet_pulls"],
    "stream_document_upsert": ["txn_documents"],
    "stream_monthly_actuals": ["ledger_postings"],
    "stream_bank_matching": ["ledger_postings", "txn_documents"],
}
REDELIVERABLE_TABLES = ("load_exports", "timesheet_pulls")


def shuffle_and_split(table_name, num_chunks):
    """Shuffle a supplied table and split it into chunks, duplicating every row if the table allows redelivery."""
    table = read_supplied_table(table_name)
    indices = list(range(len(table))) * (2 if table_name in REDELIVERABLE_TABLES else 1)
    random.Random(4).shuffle(indices)
    return [table.take(indices[offset::num_chunks]) for offset in range(num_chunks)]


@pytest.fixture
def source(spark, tmp_path):
    return landing(
        tmp_path,
        **{
            name: read_supplied_table(name)
            for name in ("setup_lists", "account_tree", "business_rules")
        },
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_arrivals_across_runs_match_batch_result(
    spark, tmp_path, source, name
):
    chunks_by_table = {
        table: shuffle_and_split(table, 3) for table in STREAMED_TABLES[name]
    }
    for chunk_indices, files_per_batch in (([0], None), ([1, 2], 1), ([], None)):
        for table in chunks_by_table:
            for index in chunk_indices:
                write_landed_file(tmp_path, table, chunks_by_table[table][index])
        result_df = discover_jobs()[name](
            spark, source, str(tmp_path / "out"), files_per_batch=files_per_batch
        )
        assert_matches_sql(result_df, name, source)


@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if name != "stream_delivery_loads"]
)
def test_replay_is_idempotent_after_failure_between_publish_and_checkpoint(
    spark, tmp_path, source, monkeypatch, name
):
    for table in STREAMED_TABLES[name]:
        write_landed_file(tmp_path, table, read_supplied_table(table))
    original_publish = Warehouse._publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", publish_then_fail)
        discover_jobs()[name](spark, source, str(tmp_path / "out"))
    assert_matches_sql(
        discover_jobs()[name](spark, source, str(tmp_path / "out")), name, source
    )


def test_week_falls_back_to_older_pull_when_later_page_empties_it(spark, tmp_path):
    def ingest_and_collect_weeks(*rows):
        write_landed_file(tmp_path, "timesheet_pulls", rows)
        return collect_sorted_rows(
            stream_timesheet_weeks(spark, str(tmp_path), str(tmp_path / "out")),
            "week_of",
            "user_id",
        )

    older = make_timesheet("a", "2025-03-03", "2025-02-24")
    newer = make_timesheet("b", "2025-03-10", "2025-02-25", user_id="2")
    assert ingest_and_collect_weeks(older, newer) == [(day("2025-02-24"), "2")]
    revised = {**newer, "page_id": 2, "work_date": day("2025-03-04")}
    assert ingest_and_collect_weeks(revised) == [
        (day("2025-02-24"), "1"),
        (day("2025-03-03"), "2"),
    ]


def test_upsert_moves_document_across_quarters_and_ignores_stale_version(
    spark, tmp_path
):
    versions = [
        make_document(
            "Bill", "1", updated="2025-01-01T10:00:00Z", txn_date=day("2025-01-01")
        ),
        make_document(
            "Bill", "1", updated="2025-01-01T03:00:00-08:00", txn_date=day("2024-07-01")
        ),
        make_document(
            "Bill", "1", updated="2025-01-01T12:00:00+05:00", txn_date=day("2023-01-01")
        ),
    ]
    for version in versions:
        write_landed_file(tmp_path, "txn_documents", [version])
        current_df = stream_document_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(current_df, "txn_date") == [(day("2024-07-01"),)]


def test_posting_matches_late_document_and_rematches_when_earlier_version_arrives(
    spark, tmp_path
):
    source = write_minimal_sources(
        tmp_path,
        ledger_postings=[
            make_posting(
                "2021-01-01", "Tbank", -5, ledger="GL", txn_type="Check", txn_id="T1"
            )
        ],
    )
    first, second = (
        make_document("Purchase", "1", line(5, account_expense={"account_ref": ref}))
        for ref in "ab"
    )
    matched_accounts = []
    for documents in ([], [second], [first]):
        write_landed_file(tmp_path, "txn_documents", documents)
        matched_accounts += collect_sorted_rows(
            stream_bank_matching(spark, source, str(tmp_path / "out")),
            "activity_acc_id",
        )
    assert matched_accounts == [(None,), ("Tb",), ("Ta",)]


def test_exports_are_counted_exactly_once_despite_late_files_duplicates_and_restart(
    spark, tmp_path, monkeypatch
):
    def write_export(subdir, file_name, content):
        (tmp_path / "load_exports" / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / "load_exports" / subdir / file_name).write_text(content)

    def run_and_collect_loads():
        return collect_sorted_rows(
            watch_load_exports(spark, str(tmp_path), output.root),
            "load_id",
            "crop",
            "sightings",
        )

    def publish_then_fail(warehouse, name, *args):
        df = original_publish(warehouse, name, *args)
        if name == "current_loads":
            raise RuntimeError("stopped on purpose")
        return df

    output = Warehouse(spark, str(tmp_path / "out"))
    original_publish = Warehouse._publish
    write_export("landed_at=2000", "new.csv", "load_id,crop\n1,Oats\n1,\n,Rye\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", publish_then_fail)
        run_and_collect_loads()
    write_export("landed_at=1000", "old.csv", "crop,load_id\nStale,1\nFlax,2")
    write_export("again/landed_at=2000", "new.csv", "load_id,crop\n1,Oats\n1,\n,Rye\n")
    write_export("landed_at=3000", "empty.csv", "")
    assert run_and_collect_loads() == [(1, None, 3), (2, "Flax", 1)]
    assert collect_sorted_rows(
        output.read("findings/lines_without_load_id"), "crop"
    ) == [("Rye",)]


def test_small_export_files_are_packed_into_few_partitions_and_read_once(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    lines_read = spark.sparkContext.accumulator(0)
    partition_counts = []

    def count_line(text):
        lines_read.add(1)
        return text

    def number_lines_spy(batch_df, session):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        return number_lines(
            batch_df.withColumn("text", F.udf(count_line).asNondeterministic()("text")),
            session,
        )

    (tmp_path / "load_exports").mkdir()
    for n in range(100 * cores):
        (tmp_path / "load_exports" / f"landed_at={-n},loads {n}.csv").write_text(
            "load_id\n\n1\n"
        )
    monkeypatch.setattr(deliveries, "number_lines", number_lines_spy)
    original_conf = spark.conf.getAll
    loads_df = watch_load_exports(spark, str(tmp_path)).withColumn(
        "landed_at", F.unix_micros("landed_at")
    )
    assert collect_sorted_rows(
        loads_df, "file_name", "landed_at", "line_no", "sightings"
    ) == [("loads 0.csv", 0, 1, 100 * cores)]
    assert lines_read.value == 300 * cores and max(partition_counts) <= 2 * cores
    assert spark.conf.getAll == original_conf
