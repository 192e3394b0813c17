"""Tests for exact deduplication."""

import hashlib
import random

from pyspark.sql import functions as F

from tallybarn.llm.copies import drop_exact_duplicates, group_exact_duplicates
from tallybarn.llm.queries import exact_dedup, read_corpus
from tests.llm.support import assert_matches_statement, documents, get_executed_plan
from tests.support import get_data_dir, collect_sorted_rows

ROWS = [
    (1, "a b"),
    (2, "a \t\x0b\x0c\r\nb"),
    (3, "ab"),
    (4, "A b"),
    (5, "a b"),
    (6, None),
    (7, ""),
    (8, "é x"),
    (9, "éx "),
    (10, "twice"),
    (10, "twice"),
    (None, "a                b"),
    (11, "long " * 400_000),
    (12, "long " * 400_000 + "er"),
]
EXPECTED_ROWS = [
    (1, 2, 3, False),
    (2, 2, 3, True),
    (3, 2, 3, False),
    (4, 4, 1, True),
    (5, 5, 1, True),
    (6, 6, 2, True),
    (7, 6, 2, False),
    (8, 8, 2, True),
    (9, 8, 2, False),
    (10, 10, 2, False),
    (10, 10, 2, True),
    (11, 11, 1, True),
    (12, 12, 1, True),
]


def test_keeps_longest_duplicate_and_handles_edge_case_rows(spark):
    groups = group_exact_duplicates(documents(spark, ROWS), fan_in=2)
    assert collect_sorted_rows(groups.drop("digest")) == EXPECTED_ROWS
    assert (
        groups.filter("doc_id = 1").first().digest == hashlib.sha256(b"ab").hexdigest()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    groups = group_exact_duplicates(
        documents(spark, ROWS), digest=lambda content: F.length(content) % 2, fan_in=1
    )
    assert collect_sorted_rows(groups.drop("digest")) == EXPECTED_ROWS


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    df = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(df)
    assert deduplicated.columns == df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == [
        2,
        4,
        5,
        6,
        8,
        10,
        11,
        12,
    ]


def test_groups_duplicates_in_skewed_input(spark):
    df = spark.range(0, 30_000, 1, 24).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    duplicates = group_exact_duplicates(df, fan_in=2).filter("group_size > 1")
    assert collect_sorted_rows(duplicates.groupBy("keep_id", "group_size").count()) == [
        (1, 10_000, 10_000)
    ]


def test_duplicates_in_adjacent_partitions_are_distributed_across_tasks(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    groups = group_exact_duplicates(
        spark.range(0, 200_000, 1, 2).selectExpr("id AS doc_id", "'' AS text"),
        run_rows=1000,
    )
    partition_counts = collect_sorted_rows(
        groups.groupBy(F.spark_partition_id(), "keep_id", "group_size").count()
    )
    assert {row[1:3] for row in partition_counts} == {(0, 200_000)} and max(
        row[3] for row in partition_counts
    ) < 50_000


def test_random_rows_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(5))) for _ in range(2000)]
    rows = [(rng.randrange(900), text) for text in texts]
    ids_by_content = {}
    for doc_id, text in sorted(rows, key=lambda row: (-len(row[1]), row[0])):
        ids_by_content.setdefault("".join(text.split()), []).append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ids_by_content.values()
        for rank, doc_id in enumerate(ids)
    ]
    assert collect_sorted_rows(
        group_exact_duplicates(documents(spark, rows), fan_in=3, run_rows=40).drop(
            "digest"
        )
    ) == sorted(expected)


def test_scans_input_once_when_selecting_only_retained_ids(spark):
    groups = group_exact_duplicates(
        read_corpus(spark, get_data_dir("sf0.001"), "documents")
    )
    assert (
        get_executed_plan(groups.filter("kept").select("doc_id")).count("FileScan") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_with_one_scan_and_no_python_udfs(spark):
    result = exact_dedup(spark, get_data_dir("sf0.01"))
    assert_matches_statement(result, "exact_dedup", get_data_dir("sf0.01"))
    plan = get_executed_plan(result)
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Arrow" not in plan
