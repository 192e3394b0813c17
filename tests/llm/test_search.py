"""Tests for exact top-k inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallybarn.llm import search
from tallybarn.llm.queries import nearest_vectors
from tallybarn.llm.search import BlockSearch, top_inner_products
from tests.llm.support import assert_matches_statement, documents
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-(vectors[query_id] @ vector).item(), vec_id)
            for vec_id, vector in enumerate(vectors)
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("kind", ["int", "double"])
def test_matches_brute_force_with_skewed_norms_and_ties(spark, kind):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(1500, 12))
        * np.linspace(3, 0.3, 12)
        * rng.lognormal(size=(1500, 1))
    )
    vectors = vectors.astype(int if kind == "int" else float)
    vectors[::3] = vectors[30]
    df = documents(
        spark, enumerate(vectors.tolist()), f"vec_id long, embedding array<{kind}>"
    )
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 7, query_block=40, block_components=6000
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force_top_k(vectors, range(0, 1500, 10), 7),
    )


def test_handles_invalid_duplicate_and_empty_inputs(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (2, [-3.0]),
        (3, []),
        (4, None),
        (None, [9.0, 9.0]),
    ]
    rows += [(5, [1.0, None]), (6, [math.nan, 1.0]), (7, [1.0, -math.inf])]
    df = documents(spark, rows, "vec_id long, embedding array<double>")
    assert collect_sorted_rows(top_inner_products(df, df, 5)) == [
        *[
            (1, 1, 3, 0),
            (1, 2, 2, -3),
            (2, 1, 3, 0),
            (2, 2, 1, -3),
            (3, 1, 1, 0),
            (3, 2, 2, 0),
        ]
    ]
    assert top_inner_products(df.limit(0), df, 5).count() == 0
    assert top_inner_products(df, df.limit(0), 5).count() == 0


@pytest.mark.parametrize(("kind", "long"), [("long", 5_120_000_000), ("double", 1e200)])
def test_large_norm_ranks_first_and_raises_only_on_score_overflow(spark, kind, long):
    one = type(long)(1)
    schema = f"vec_id long, embedding array<{kind}>"
    df = documents(spark, [(0, [2 * one]), (1, [long]), (2, [one, one])], schema)
    assert collect_sorted_rows(top_inner_products(df, df, 1)) == [
        (0, 1, 1, 2 * long),
        (1, 1, 0, 2 * long),
        (2, 1, 1, long),
    ]
    large_norm_table = pa.table({"vec_id": [1], "embedding": [[long]]})
    with pytest.raises(OverflowError):
        BlockSearch(np.eye(1), head=1, k=1, exclude_self=False).best(
            large_norm_table, large_norm_table
        )
    with pytest.raises(ValueError, match="2 components"):
        top_inner_products(df, df, 1, max_width=1)


def test_prunes_most_tiles_when_norms_are_skewed(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 4)) * rng.lognormal(size=(3000, 1))
    df = documents(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    tile_counts = []
    original_tiles_needed = search.tiles_needed
    monkeypatch.setattr(
        search,
        "tiles_needed",
        lambda *norms: tile_counts.extend(original_tiles_needed(*norms)) or tile_counts,
    )
    result_df = top_inner_products(
        df.filter("vec_id % 20 = 0"), df, 3, query_block=30, block_components=400
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force_top_k(vectors, range(0, 3000, 20), 3),
    )
    tiles_per_row, tiles_per_column = tile_counts
    assert (
        sum(tiles_per_row)
        == sum(tiles_per_column)
        < 0.2 * len(tiles_per_row) * len(tiles_per_column)
    )


def test_bounds_prune_most_score_computations(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 32)) / np.arange(1, 33)
    table = pa.table({"vec_id": np.arange(20_000), "embedding": vectors.tolist()})
    score_counts, original_scores = [], search._scores
    monkeypatch.setattr(
        search,
        "_scores",
        lambda *args: score_counts.append(len(args[1])) or original_scores(*args),
    )
    BlockSearch(np.eye(32), head=8, k=5, exclude_self=True).best(
        table.slice(0, 100), table
    )
    assert sum(score_counts) < 0.01 * 100 * 20_000


def test_nearest_vectors_matches_sql(spark):
    assert_matches_statement(
        nearest_vectors(spark, get_data_dir("sf0.1")),
        "nearest_vectors",
        get_data_dir("sf0.1"),
    )
