"""Helpers for building small test corpora and checking results. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.llm.queries import duckdb_sql
from tests.support import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket component content copies digest hash kept key label node position row salt score shard size slot "
    "verdict _key_hash _position odd.name"
).split()


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    """Sample ``length`` words from a synthetic vocabulary of ``vocab_size`` words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def assert_matches_statement(
    result: DataFrame, query_name: str, source_dir: str
) -> None:
    """Assert that a result has the same columns, types and rows as the named SQL query run in DuckDB."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    tables = result.toArrow(), connection.sql(duckdb_sql(query_name)).to_arrow_table()
    actual, expected = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual == expected
    assert_same_rows(
        *([tuple(row.values()) for row in table.to_pylist()] for table in tables)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
