"""Tests for merge-on-read tables, which implement upserts as appends."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallybarn.operators.schema import SchemaError
from tallybarn.sources import keyed
from tallybarn.sources.keyed import (
    MIN_SEGMENTS_TO_MERGE,
    KeyedTable,
    PatchedTable,
    find_compaction_start,
)
from tallybarn.sources.warehouse import Warehouse
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows


def numbers(spark, num_rows, batch_id):
    return spark.range(0, num_rows, 1, 4).selectExpr(
        "id AS key", f"{batch_id} AS at", "sha1(string(id)) AS value"
    )


def total_parquet_bytes(directory):
    return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))


def test_random_upserts_match_reference_dict_across_replays_and_compactions(
    spark, tmp_path
):
    rng, expected = random.Random(0), {}
    table = KeyedTable(
        Warehouse(spark, str(tmp_path)), "t", ["key"], ["at"], summed=["seen"]
    )
    timestamps = iter(rng.sample(range(1000), 1000))
    for batch_id in range(7):
        rows = [(rng.choice([None, *range(12)]), next(timestamps)) for _ in range(8)]
        for key, ts in rows:
            latest_ts, seen_count = expected.get(key, (-1, 0))
            expected[key] = (max(latest_ts, ts), seen_count + 1)
        values_sql = ", ".join(
            f"(int({'NULL' if key is None else key}), {ts}, 1L)" for key, ts in rows
        )
        for _ in range(2):
            table.append(
                spark.sql(f"VALUES {values_sql} AS t (key, at, seen)"), batch_id
            )
        assert collect_sorted_rows(
            Warehouse(spark, str(tmp_path)).read("t")
        ) == sort_rows((k, *v) for k, v in expected.items())
    assert len(table.warehouse.lineage("t")) <= MIN_SEGMENTS_TO_MERGE


def test_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for size in (1000, 200_000):
        table = KeyedTable(
            Warehouse(spark, str(tmp_path / str(size))), "t", ["key"], ["at"]
        )
        table.append(numbers(spark, size, 0), 0)
        bytes_before = total_parquet_bytes(table.warehouse.root)
        table.append(numbers(spark, 20, 1), 1)
        bytes_written.append(total_parquet_bytes(table.warehouse.root) - bytes_before)
        assert collect_sorted_rows(table.read().groupBy("at").count()) == [
            (0, size - 20),
            (1, 20),
        ]
    assert bytes_written[0] == bytes_written[1] < bytes_before / 1000
    assert "SortMergeJoin" not in get_physical_plan(table.read())


@given(st.lists(st.integers(1, 10_000), min_size=1, max_size=300))
def test_segment_count_and_write_amplification_are_logarithmic(batch_sizes):
    segment_sizes, rewritten_size = [], 0
    for size in batch_sizes:
        segment_sizes.append(size)
        if compacted_sizes := segment_sizes[
            (start := find_compaction_start(segment_sizes)) :
        ]:
            segment_sizes[start:] = [sum(compacted_sizes)]
            rewritten_size += sum(compacted_sizes)
        assert len(segment_sizes) <= MIN_SEGMENTS_TO_MERGE + math.log2(
            sum(segment_sizes)
        )
    assert rewritten_size <= sum(batch_sizes) * (1 + math.log2(sum(batch_sizes)))


def test_read_keys_uses_predicate_pushdown_for_few_keys_and_join_for_many(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        Warehouse(spark, str(tmp_path)),
        "t",
        ["key"],
        ["at"],
        lowest_wins=True,
        found_by=["key"],
    )
    table.append(numbers(spark, 5000, 5), 0)
    table.append(numbers(spark, 2, 3), 1)
    for file in table.read().inputFiles():
        hashes = (
            pq.ParquetFile(file.removeprefix("file://")).read()["key_hash"].to_pylist()
        )
        assert hashes == sorted(hashes)
    lookup_keys_df = spark.sql("VALUES (1L), (1L), (70L), (-4L), (NULL) AS t (key)")
    assert "In(key_hash" in get_physical_plan(table.read_keys(lookup_keys_df))
    for max_keys in (keyed.MAX_LISTED_KEYS, 1):
        monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", max_keys)
        assert collect_sorted_rows(table.read_keys(lookup_keys_df), "key", "at") == [
            (1, 3),
            (70, 5),
        ]
    with pytest.raises(SchemaError, match="value"):
        table.append(numbers(spark, 1, 0).drop("value"), 2)


def test_patch_inserts_reverts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path
):
    def make_snapshot(values):
        values_sql = ", ".join(
            f"(int({key}), int({value}))" for key, value in [*values.items(), (-1, -1)]
        )
        return spark.sql(
            f"VALUES {values_sql.replace('None', 'NULL')} AS t (key, value)"
        ).filter("NOT key <=> -1")

    rng, current = random.Random(1), {99: 1}
    table = PatchedTable(Warehouse(spark, str(tmp_path)), "t", ["key"])
    table.replace(make_snapshot(current))
    for size in (4, 5, 0, 3, 6):
        target = {
            key: rng.choice([None, 1]) for key in rng.sample([None, *range(6)], size)
        }
        assert collect_sorted_rows(
            table.patch(table.read(), make_snapshot(target))
        ) == sort_rows(target.items())
        assert collect_sorted_rows(table.last_patched_keys()) == sort_rows(
            {(key,) for key, _ in current.items() ^ target.items()}
        )
        current = target
    assert table.warehouse.read_stored("t").filter("key = 99").isEmpty()

    version = table.warehouse.version("t")
    table.patch(table.read(), make_snapshot(current))
    assert table.warehouse.version("t") == version
    assert collect_sorted_rows(table.replace(make_snapshot({}))) == []
    assert collect_sorted_rows(table.patch(table.read(), make_snapshot({7: 7}))) == [
        (7, 7)
    ]
