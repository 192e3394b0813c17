"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallybarn.llm.mixing import mix_sources, plan_mix
from tallybarn.llm.queries import source_mix
from tests.llm.support import documents
from tests.support import get_data_dir, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, weights, total, max_epochs=3):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_meets_targets(plan, weights=None):
    rows_by_source = group_by_source(plan)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = weights or {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }
    targets = compute_expected_targets(sizes, weights, sum(sizes.values()))
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 6000
        + ["Zed"] * 900
        + ["é"] * 40
        + ["\U0001f9ea"] * 300
        + ["～"] * 5
        + [None] * 500
        + [""] * 9
    )
    rows = [
        (doc_id, "word " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, rows, SCHEMA)


def test_redistributes_excess_from_capped_sources_and_meets_targets(corpus):
    assert_meets_targets(plan_mix(corpus, (1, 2, 3)))


def test_named_weights_exclude_unlisted_sources(corpus):
    weights = dict.fromkeys(["Zed", "é", "\U0001f9ea", "～", ""], 0) | {
        "hot": 1,
        None: 5,
    }
    assert_meets_targets(plan_mix(corpus, {"hot": 1, None: 5}), weights)


def test_threshold_sampling_matches_sorting_by_hash(corpus):
    plan = plan_mix(corpus, {"hot": 1}, budgets=[0.1]).filter(
        "source = 'hot' AND size > 0"
    )
    rows = plan.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    ).collect()
    cumulative_size = 0
    for row in rows:
        assert row.copies == (cumulative_size + row.size / 2 <= row.target)
        cumulative_size += row.size


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(corpus):
    budgets = [0.05, 0.4, 1.0, 9.0]
    plan = plan_mix(corpus.repartition(3), (1, 2, 3), budgets)
    copies = plan.groupBy("doc_id").pivot("budget", budgets).sum("copies").collect()
    assert all(list(row[1:]) == sorted(row[1:]) and row[-1] == 3 for row in copies)
    assert collect_sorted_rows(plan.filter("budget = 1")) == collect_sorted_rows(
        plan_mix(corpus, (1, 2, 3))
    )


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "y"),
        (3, "", "y"),
        (None, "a", "x"),
    ]
    df = documents(spark, [*rows, (4, "w\n" * 500_000, None)], SCHEMA)
    mixed = mix_sources(df, (1, 2, 3))
    assert mixed.columns == df.columns
    assert Counter(row.doc_id for row in mixed.select("doc_id").collect()) == {
        1: 6,
        4: 1,
    }
    assert mix_sources(df.limit(0), (1, 2, 3)).count() == 0


def test_corpus_mix_meets_targets(spark):
    assert_meets_targets(source_mix(spark, get_data_dir("sf0.01")))
