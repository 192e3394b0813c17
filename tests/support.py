"""Shared test helpers for comparing results and building small landing tables."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybarn.crosscheck import build_duckdb_sql
from tallybarn.sources.schemas import TABLE_SCHEMAS

_sequence = count(1)


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the landing tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        path = Path(source_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first and floats last, so rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Only floats get a tolerance, to allow for summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(
    result_df: DataFrame, query_name: str, source_dir: str | Path
) -> None:
    """Assert that a DataFrame matches the columns, types and rows of the named SQL query."""
    assert_matches_query(result_df, build_duckdb_sql(query_name), source_dir)


def assert_matches_query(
    result_df: DataFrame, query: str, source_dir: str | Path
) -> None:
    """Assert that a DataFrame matches the columns, types and rows of a DuckDB query over the landing tables."""
    actual = result_df.toArrow()
    expected = connect_duckdb(source_dir).sql(query).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_same_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool for the ``name`` parameter of each selected test using the calling fixture.

    On small tables, Spark query planning dominates the runtime, so running jobs sequentially leaves cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)


def write_landed_file(
    source_dir: Path, table_name: str, rows: Sequence[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to a landing table. Columns missing from a row are written as null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        )
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{next(_sequence):06d}.parquet")


def landing(source_dir: Path, **tables: Sequence[Mapping] | pa.Table) -> str:
    """Write the given landing tables, create the rest empty, and return the source directory."""
    for table_name in TABLE_SCHEMAS:
        write_landed_file(source_dir, table_name, tables.get(table_name, []))
    return str(source_dir)


def read_supplied_table(table_name: str, scale: str = "sf0.001") -> pa.Table:
    """Read a table from the test dataset at the given scale factor."""
    return pq.read_table(Path(get_data_dir(scale), f"{table_name}.parquet"))


def day(text: str) -> date:
    return date.fromisoformat(text)


def money(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def rule(
    rule_set: str, match_kind: str, match_text: str, outcome: str, **overrides: object
) -> dict:
    """Build a business rule row with an increasing ``rule_no``."""
    fields = {
        "rule_set": rule_set,
        "match_kind": match_kind,
        "match_text": match_text,
        "outcome": outcome,
    }
    return {"rule_no": next(_sequence), **fields, **overrides}


def make_account(
    list_id: str, acct_num: str | None, account_type: str, **overrides: object
) -> dict:
    """Build an active account row for tenant ``T``."""
    fields = {"list_id": list_id, "acct_num": acct_num, "account_type": account_type}
    return {
        "record_no": next(_sequence),
        "tenant": "T",
        "entity": "Account",
        "active": True,
        **fields,
        **overrides,
    }


def make_posting(
    txn_date: str, acc_id: str, amount: object, **overrides: object
) -> dict:
    """Build a stored profit-and-loss posting for the Canadian tenant ``T``."""
    defaults = {
        "ledger": "PL",
        "tenant": "T",
        "country": "Canada",
        "acc_num": acc_id,
        "fx_rate": Decimal("1.3"),
    }
    fields = {"txn_date": day(txn_date), "acc_id": acc_id, "amount": money(amount)}
    return {"row_id": next(_sequence), **defaults, **fields, **overrides}


def make_document(
    entity: str,
    doc_id: str,
    *lines: Mapping,
    updated: str | None = None,
    **overrides: object,
) -> dict:
    """Build one ingested version of a document for tenant ``T``."""
    defaults = {
        "tenant": "T",
        "txn_date": day("2025-06-01"),
        "meta_data": {"last_updated_time": updated},
    }
    fields = {"entity": entity, "doc_id": doc_id, "doc_lines": list(lines)}
    return {"doc_seq": next(_sequence), **defaults, **fields, **overrides}


def line(amount: object, **overrides: object) -> dict:
    """Build a document line item with a unique ID."""
    return {"id": str(next(_sequence)), "amount": money(amount), **overrides}


def page(entity: str, pulled_on: str, body: object, tenant: str = "T") -> dict:
    """Build an ingested page row, serializing a non-string body as JSON."""
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "page_id": next(_sequence),
        "tenant": tenant,
        "entity": entity,
        "pulled_on": day(pulled_on),
        "body": text,
    }


def sheet(name: str, *lines: Sequence[str]) -> list[dict]:
    """Build the rows of a manually maintained spreadsheet. The first line is the header."""
    return [
        {"sheet": name, "line_no": line_no, "cells": list(cells)}
        for line_no, cells in enumerate(lines)
    ]


def make_account_hierarchy(*edges: tuple[str | None, str | None]) -> list[dict]:
    """Build account hierarchy rows from (child name, parent name) pairs."""
    return [
        {"row_no": n, "child_name": child, "parent_name": parent}
        for n, (child, parent) in enumerate(edges, 1)
    ]


def make_timesheet(
    timesheet_id: str, pulled_on: str, work_date: str, **overrides: object
) -> dict:
    """Build a snapshot of a one-hour timesheet entry for tenant ``HighRange``."""
    defaults = {"tenant": "HighRange", "page_id": 1, "user_id": "1", "duration": 3600}
    return {
        "timesheet_id": timesheet_id,
        "pulled_on": day(pulled_on),
        "work_date": day(work_date),
        **defaults,
        **overrides,
    }


def export(file_name: str, landed_at: str, body: str) -> dict:
    """Build a grain-load export row, interpreting ``landed_at`` as UTC."""
    return {
        "file_name": file_name,
        "landed_at": datetime.fromisoformat(landed_at).replace(tzinfo=UTC),
        "body": body,
    }


# Maps each account name to its (account type, profit type, category).
MINIMAL_CHART_OF_ACCOUNTS = {
    "sales": ("Income", "Sales Revenue", "General"),
    "goods": ("Cost of Goods Sold", "Cost of Goods Sold", "General"),
    "wages": ("Expense", "Direct Operating Expenses", "Wages and benefits - direct"),
    "rent": ("Income", "Other Operating Revenue", "General"),
    "office": ("Expense", "Operating Overheads", "General"),
    "interest": ("Other Income", "Other Income", "General"),
    "losses": ("Other Expense", "Other Expense", "General"),
}


def write_minimal_sources(
    source_dir: Path, rules: Sequence[Mapping] = (), **tables: Sequence[Mapping]
) -> str:
    """Write a source directory in which tenant ``T`` has account ``Tbank`` and one account per profit type."""
    accounts = [make_account("bank", "100000", "Bank")]
    edges = [("Income Statement", "Account")]
    for acct_num, (name, (account_type, profit_type, category)) in enumerate(
        MINIMAL_CHART_OF_ACCOUNTS.items(), 400000
    ):
        accounts.append(
            make_account(name, str(acct_num), account_type, short_name=name)
        )
        edges += [
            (profit_type, "Income Statement"),
            (category, profit_type),
            (f"T {acct_num} {name}", category),
        ]
    all_rules = [*rules, rule("country", "any", "", "Canada", tenant="T")]
    return landing(
        source_dir,
        setup_lists=accounts,
        account_tree=make_account_hierarchy(*edges),
        business_rules=all_rules,
        **tables,
    )
