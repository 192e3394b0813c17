"""Tests for best-fit-decreasing sharding."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybarn.llm.packing import OpenBins, best_fit_decreasing, pack_balanced_bins
from tallybarn.llm.queries import packed_shards, read_corpus
from tallybarn.llm.sharding import pack_shards, write_shards
from tests.llm.support import documents
from tests.support import get_data_dir, collect_sorted_rows


def naive_bin_pack(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def collect_shards(assignments_df):
    shards = defaultdict(list)
    for row in sorted(assignments_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 60), max_size=80), st.integers(1, 100))
def test_histogram_packing_matches_naive_packing(sizes, capacity):
    bins = defaultdict(list)
    for run in best_fit_decreasing(histogram(sizes), capacity):
        bins[run.bin] += [run.size] * run.items
    assert list(bins.values()) == naive_bin_pack(sizes, capacity)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 1000), max_size=60), st.integers(1, 12))
def test_balanced_bins_hold_all_items_and_exceed_mean_load_by_at_most_one_item(
    sizes, num_bins
):
    loads = [0] * num_bins
    for run in pack_balanced_bins(histogram(sizes), num_bins):
        loads[run.bin] += run.size * run.items
        assert loads[run.bin] - run.size <= sum(sizes) / num_bins
    assert sum(loads) == sum(sizes)


@pytest.mark.parametrize("count", [39, 100, 1001])
def test_equal_size_items_are_distributed_evenly(count):
    item_counts = [0] * 40
    for run in pack_balanced_bins([(100, count)], 40):
        item_counts[run.bin] += run.items
    assert sum(item_counts) == count and max(item_counts) - min(item_counts) == 1


def test_large_sizes_are_packed_exactly_unless_rounding_is_enabled(spark):
    sizes = [65_537, 65_535] * 10
    df = spark.createDataFrame(enumerate(sizes), "doc_id long, bytes long")
    exact_df, rounded_df = (
        pack_shards(df, df.doc_id, df.bytes, 131_072, size_bits=bits)
        for bits in (None, 16)
    )
    assert (
        len(collect_shards(exact_df))
        == len(naive_bin_pack(sizes, 131_072))
        == 10
        < len(collect_shards(rounded_df))
    )


def test_open_bins_tree_stays_balanced():
    bins = OpenBins()
    for remaining_capacity in range(4000):
        bins.add(remaining_capacity, 0)
    assert [bins.pop_tightest(1000)[0] for _ in range(3000)] == list(range(1000, 4000))
    assert bins.pop_tightest(1000) is None and bins.height <= 14


def test_fixed_capacity_sharding_matches_naive_packing(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.randrange(150), rng.randrange(1, 200)) for doc_id in range(400)
    ]
    df = spark.createDataFrame(rows, "doc_id long, site int, bytes int")
    shards = collect_shards(
        pack_shards(df, F.col("site"), F.col("bytes"), capacity=700)
    )
    site_sizes = [
        sum(size for _, site, size in rows if site == group_key)
        for group_key in {row[1] for row in rows}
    ]
    loads = [
        sum(assignment.row.bytes for assignment in shard) for shard in shards.values()
    ]
    assert loads == list(map(sum, naive_bin_pack(site_sizes, 700)))


def test_skewed_keys_and_sizes_produce_balanced_deterministic_shards(spark):
    df = spark.range(30_000).withColumn(
        "site", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    assignments_df = pack_shards(df, F.col("site"), F.lit(10), shards=3)
    assert [len(shard) for shard in collect_shards(assignments_df).values()] == [
        10_000
    ] * 3
    assert collect_sorted_rows(
        pack_shards(df.repartition(5), F.col("site"), F.lit(10), shards=3)
    ) == collect_sorted_rows(assignments_df)


def test_packs_and_writes_edge_case_rows(spark, tmp_path):
    df = documents(
        spark,
        [
            (1, None),
            (2, None),
            (3, ""),
            (4, "a"),
            (4, "a"),
            (None, "a"),
            (5, "x" * 2_000_001),
        ],
    )
    assignments_df = pack_shards(df, F.col("text"), F.length("text"), shards=40)
    doc_id_counts = [
        Counter(assignment.row.doc_id for assignment in shard)
        for shard in collect_shards(assignments_df).values()
    ]
    assert doc_id_counts[:2] == [{5: 1}, {4: 2, None: 1}] and sorted(
        map(sorted, doc_id_counts[2:])
    ) == [[1, 2], [3]]
    write_shards(df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        assignments_df.filter("row.doc_id > 0"), "row.doc_id", "shard"
    )


def test_handles_empty_input_and_rejects_conflicting_options(spark, tmp_path):
    assignments_df = pack_shards(
        documents(spark, []), F.col("text"), F.lit(1), shards=4
    )
    write_shards(documents(spark, []), assignments_df, str(tmp_path / "shards"))
    assert assignments_df.count() == 0 and not list(tmp_path.glob("shards/shard=*"))
    with pytest.raises(ValueError):
        pack_shards(documents(spark, []), F.col("text"), F.lit(1), capacity=5, shards=4)


def test_corpus_shards_are_balanced_and_colocate_duplicate_texts(spark):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus(spark, get_data_dir("sf0.1"), "documents").collect()
    }
    shards = collect_shards(packed_shards(spark, get_data_dir("sf0.1")))
    rows = [row for shard in shards.values() for row in shard]
    assert list(shards) == list(range(40)) and sorted(
        row.doc_id for row in rows
    ) == sorted(texts)
    for row in rows:
        assert (row.size - 16, row.text_crc32) == (
            len(texts[row.doc_id]),
            zlib.crc32(texts[row.doc_id]),
        )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = [sum(row.size for row in shard) for shard in shards.values()]
    assert max(shard_sizes) < 1.002 * min(shard_sizes)
