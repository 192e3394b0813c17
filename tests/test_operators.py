"""Tests for the generic operators against brute-force references, using small random and edge-case inputs."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybarn.operators.components import connected_components
from tallybarn.operators.concurrency import run_concurrently, locked_cached_property
from tallybarn.operators.dedupe import keep_first, keep_last
from tallybarn.operators.grain import grain_summary, split_keys
from tallybarn.operators.intervals import build_day_index, find_overlapping_pairs
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.merge import replace_from_date, replace_groups, stack, upsert
from tallybarn.operators.ordered import exact_median, match_as_of, with_previous_value
from tallybarn.operators.schema import SchemaError, flatten_structs
from tallybarn.operators.trees import add_root_paths, subtree_totals
from tests.support import assert_same_rows, day, collect_sorted_rows


def test_join_dimension_never_matches_null_keys(spark):
    fact_df = spark.sql("VALUES (1, 'a'), (2, NULL), (3, 'z') AS facts (id, key)")
    dimension_df = spark.sql(
        "VALUES ('a', 'found'), (NULL, 'wrong') AS names (key, name)"
    )
    assert collect_sorted_rows(
        join_dimension(fact_df, dimension_df, ["key"]), "id", "name"
    ) == [(1, "found"), (2, None), (3, None)]
    assert collect_sorted_rows(
        join_dimension(fact_df, dimension_df, ["key"], "left_anti"), "id"
    ) == [(2,), (3,)]


def test_deduplication_keeps_whole_rows_and_sorts_nulls_first(spark):
    df = spark.sql(
        "VALUES ('k', NULL, 'x'), ('k', 1, 'y'), ('k', 2, NULL), (NULL, 1, 'z') AS t (key, at, value)"
    )
    assert collect_sorted_rows(keep_last(df, ["key"], ["at"])) == [
        (None, 1, "z"),
        ("k", 2, None),
    ]
    assert collect_sorted_rows(keep_first(df, ["key"], ["at"])) == [
        (None, 1, "z"),
        ("k", None, "x"),
    ]


def test_add_root_paths_handles_any_depth_and_drops_orphans(spark):
    edges = [
        (0, None),
        *((node, node - 1) for node in range(1, 120)),
        (500, 999),
        (501, 500),
    ]
    paths_df = add_root_paths(
        spark.createDataFrame(edges, "node int, parent int"), "node"
    )
    assert dict(collect_sorted_rows(paths_df, "node", "path")) == {
        node: list(range(node + 1)) for node in range(120)
    }


@pytest.mark.parametrize("shape", ["random links", "long chain into a cycle"])
def test_subtree_totals_match_brute_force_traversal(spark, shape):
    rng = random.Random(3)
    if shape == "random links":
        parents = {
            node: rng.choice([None, 999, node, *range(60)]) for node in range(60)
        }
    else:
        parents = {node: node + 1 for node in range(70)} | {70: 64}

    def get_ancestors(node, parent_by_node):
        seen = []
        while (
            parent_by_node[node] in parent_by_node and parent_by_node[node] not in seen
        ):
            node = parent_by_node[node]
            seen.append(node)
        return seen

    acyclic_parents = {
        node: None if node in get_ancestors(node, parents) else parent
        for node, parent in parents.items()
    }
    paths_to_root = {
        node: [node, *get_ancestors(node, acyclic_parents)] for node in acyclic_parents
    }
    expected = [
        (
            node,
            path[-1],
            len(path) - 1,
            sum(
                descendant
                for descendant in acyclic_parents
                if node in paths_to_root[descendant]
            ),
        )
        for node, path in paths_to_root.items()
    ]
    nodes_df = spark.createDataFrame(
        list(parents.items()), "node long, parent long"
    ).withColumn("total", F.col("node"))
    assert_same_rows(collect_sorted_rows(subtree_totals(nodes_df, ["total"])), expected)


def test_connected_components_match_brute_force_set_merging(spark):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)
    ]
    edges = (
        chain_edges
        + star_edges
        + star_edges
        + random_edges
        + [(5000, 5000), (5001, None)]
    )

    expected = []
    for edge in ({a, b} for a, b in edges if b not in (a, None)):
        overlapping_groups = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping_groups)
        ]
    actual = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


def test_with_previous_value_crosses_block_boundaries(spark):
    rng = random.Random(7)
    rows = [(rng.choice("aaab"), position) for position in rng.sample(range(500), 120)]
    df = spark.createDataFrame(rows, "key string, position int")
    block_cols = {"coarse": F.expr("position div 60"), "fine": F.expr("position div 9")}
    result_df = with_previous_value(
        df.withColumns(block_cols),
        ["key"],
        [*block_cols, "position"],
        "position",
        "previous",
    )
    expected = [
        (
            key,
            position,
            max(
                (other for k, other in rows if k == key and other < position),
                default=None,
            ),
        )
        for key, position in rows
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "key", "position", "previous"), expected
    )


def test_medians_are_exact(spark):
    rng = random.Random(11)
    groups = {
        key: [rng.randrange(10 ** rng.randint(1, 9)) for _ in range(key)]
        for key in range(1, 25)
    }
    groups |= {
        30: [0, 0, 0, 5],
        31: [7] * 40,
        32: [1, 10**17],
        33: [10**15 + cents for cents in range(10)],
    }
    value_counts = [
        (key, Decimal(cents) / 100, n)
        for key, values in groups.items()
        for cents, n in Counter(values).items()
    ]
    df = spark.createDataFrame(value_counts, "key int, value decimal(18,2), n long")
    expected = [
        (key, statistics.median(Decimal(cents) / 100 for cents in values), len(values))
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(exact_median(df, ["key"], "value", "n")) == expected


def test_overlapping_pairs_match_brute_force_comparison(spark):
    rng = random.Random(13)
    starts = [rng.randrange(-300, 3000) for _ in range(150)]
    bounds = [
        (low, low + rng.choice([-5, 0, 1, 10, 40, 700, 10**12])) for low in starts
    ] + [(0, 10), (0, 10), (10, 20)]
    intervals = [
        (rng.choice("ab"), low, high, number)
        for number, (low, high) in enumerate(bounds)
    ]
    df = spark.createDataFrame(intervals, "key string, low long, high long, number int")
    pairs = collect_sorted_rows(
        find_overlapping_pairs(df, ["key"], finest_cell=8),
        "earlier.number",
        "later.number",
    )
    assert sorted(map(sorted, pairs)) == [
        [a[3], b[3]]
        for a, b in itertools.combinations(intervals, 2)
        if a[0] == b[0] and max(a[1], b[1]) < min(a[2], b[2])
    ]


def test_day_index_prefers_first_period_on_overlap_and_skips_inverted_periods(spark):
    periods_df = spark.sql(
        """VALUES (2, DATE '2024-01-02', DATE '2024-01-03'), (1, DATE '2024-01-01', DATE '2024-01-02'),
            (0, DATE '2024-01-03', DATE '2024-01-01'), (3, NULL, DATE '2024-01-09') AS t (line, first, last)"""
    )
    days = collect_sorted_rows(
        build_day_index(periods_df, "first", "last", "line"), "day", "line"
    )
    assert days == [
        (day("2024-01-01"), 1),
        (day("2024-01-02"), 1),
        (day("2024-01-03"), 2),
    ]


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (
            lambda stored_df, batch_df: replace_from_date(
                stored_df, batch_df, "at", ["key"]
            ),
            [
                ("a", 1, "old"),
                ("a", 2, "new"),
                ("b", 5, "old"),
                ("c", 1, "new"),
                ("d", 4, "new"),
            ],
        ),
        (
            lambda stored_df, batch_df: replace_groups(
                stored_df, batch_df, ["key"], "at"
            ),
            [("a", 3, "old"), ("b", 5, "old"), ("c", 1, "new"), ("d", 4, "new")],
        ),
        (
            lambda stored_df, batch_df: upsert(stored_df, batch_df, ["key"]),
            [("a", 2, "new"), ("b", 5, "old"), ("c", 1, "new"), ("d", 4, "new")],
        ),
    ],
    ids=["from date", "groups", "upsert"],
)
def test_merges_are_idempotent_and_reject_schema_mismatch(spark, merge, expected):
    stored_df = spark.sql(
        "SELECT *, 'old' AS side FROM VALUES ('a', 1), ('a', 3), ('b', 5), ('d', 4) AS t (key, at)"
    )
    batch_df = spark.sql(
        "SELECT *, 'new' AS side FROM VALUES ('a', 2), ('c', 1), ('d', 4) AS t (key, at)"
    )
    assert collect_sorted_rows(merge(stored_df, batch_df)) == expected
    assert collect_sorted_rows(merge(merge(stored_df, batch_df), batch_df)) == expected
    with pytest.raises(SchemaError, match="side"):
        merge(stored_df, batch_df.drop("side"))


def test_replace_from_date_supports_global_and_explicit_cutoffs(spark):
    stored_df = spark.sql(
        "VALUES ('a', DATE '2025-01-05'), ('b', DATE '2025-03-05') AS t (key, day)"
    )
    batch_df = spark.sql("SELECT 'a' AS key, DATE '2025-02-01' AS day")
    assert collect_sorted_rows(
        replace_from_date(stored_df, batch_df, "day"), "key"
    ) == [("a",), ("a",)]
    assert collect_sorted_rows(
        replace_from_date(stored_df, batch_df, "day", ["key"], day("2025-01-01")), "key"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        replace_from_date(stored_df, batch_df.limit(0), "day", since=day("2025-01-01"))
    ) == collect_sorted_rows(stored_df)


def test_unions_and_flattens_tables_with_different_schemas(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('b', named_struct('c', 2), 'list', array(3)) AS a"
    )
    flat_df = flatten_structs(stack([nested_df, spark.sql("SELECT 4 AS id")]))
    assert flat_df.columns == ["id", "a_b_c", "a_list"]
    assert collect_sorted_rows(flat_df) == [(1, 2, [3]), (4, None, None)]


def test_grain_checks_count_null_attribute_as_distinct_value(spark):
    df = spark.sql(
        "VALUES ('a', 'x'), ('a', 'x'), ('b', 'x'), ('b', NULL) AS t (key, attribute)"
    )
    assert collect_sorted_rows(split_keys(df, ["key"], ["attribute"])) == [("b", 2)]
    assert collect_sorted_rows(grain_summary(df, ["key"], ["attribute"])) == [
        (2, 3, 1, False)
    ]
    assert collect_sorted_rows(grain_summary(df.limit(0), ["key"], ["attribute"])) == [
        (0, 0, 0, True)
    ]


def test_concurrent_actions_share_cached_property_and_propagate_exceptions(spark):
    class Table:
        built = 0

        @locked_cached_property
        def rows(self):
            self.built += 1
            return spark.range(5).count()

    table = Table()
    assert run_concurrently(spark, *[lambda: table.rows] * 4) == [5] * 4
    assert table.built == 1
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_match_as_of_picks_latest_right_row_not_matched_by_later_left_rows(spark):
    rng = random.Random(5)
    left_rows, right_rows = (
        sorted((rng.randrange(40), rng.randrange(9), n) for n in range(size))
        for size in (150, 200)
    )
    expected = []
    for key in range(40):
        left_group, right_group = (
            [row for row in rows if row[0] == key] for rows in (left_rows, right_rows)
        )
        right_index = len(right_group)
        for left_index, (_, left_time, left_id) in reversed(
            list(enumerate(left_group if right_group else []))
        ):
            right_index = (
                min(
                    right_index,
                    sum(right_time <= left_time for _, right_time, _ in right_group),
                )
                - 1
            )
            expected.append(
                (
                    left_id,
                    right_group[
                        min(max(right_index, left_index), len(right_group) - 1)
                    ][2],
                )
            )
    left_df = spark.createDataFrame(left_rows, "key int, asked_on int, asker int")
    right_df = spark.createDataFrame(right_rows, "key int, offered_on int, offer int")
    matched_df = match_as_of(
        left_df, right_df, ["key"], ["asked_on", "asker"], ["offered_on", "offer"]
    )
    assert collect_sorted_rows(matched_df, "asker", "offer") == sorted(expected)
