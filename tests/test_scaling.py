"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tallybarn.accounting import firms
from tallybarn.accounting.documents import add_item_accounts
from tallybarn.accounting.ledgers import report_rows, parse_leaf_rows
from tallybarn.operators.bloom import bloom_prefilter
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import replace_from_date
from tallybarn.plans.analysis import vendor_resolution
from tallybarn.plans.books import Books
from tallybarn.plans.quality import dangling_references, document_ledger_reconciliation
from tallybarn.sources.reports import unreadable_files
from tallybarn.workforce.periods import unify_fiscal_years
from tallybarn.workforce.timesheets import surviving
from tests.support import (
    get_data_dir,
    landing,
    page,
    get_physical_plan,
    collect_sorted_rows,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "sha1(string(id)) AS value"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(SKEW_JOIN_CONF)
    df = make_skewed_df(spark)
    result_df = (
        join_dimension(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert len(result_df.collect()) == 997
    assert "skew=true" in get_physical_plan(result_df)


def test_keep_last_partially_deduplicates_before_shuffle(spark):
    plan = (
        keep_last(make_skewed_df(spark), ["key"], ["value"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_monthly_actuals_ledger_scan_pushes_down_filter_and_prunes_columns(spark):
    plan = get_physical_plan(Books(spark, get_data_dir("sf0.001")).monthly_actuals)
    [scan] = [node for node in plan.split("\n\n") if "ledger_postings.parquet" in node]
    assert "EqualTo(ledger,PL)" in scan
    assert "memo" not in scan and "party_name" not in scan


@pytest.mark.parametrize(
    "report", [dangling_references, document_ledger_reconciliation]
)
def test_document_reports_prune_unused_nested_fields(spark, report):
    scans = [
        line
        for line in get_physical_plan(
            report(spark, get_data_dir("sf0.001"))
        ).splitlines()
        if "doc_lines:" in line
    ]
    assert scans and not any(
        "description" in scan or "unit_price" in scan for scan in scans
    )


def test_allocated_ledger_avoids_sort_merge_join(spark):
    assert "SortMergeJoin" not in get_physical_plan(
        Books(spark, get_data_dir("sf0.001")).allocated_ledger
    )


def test_report_json_is_parsed_once(spark):
    books = Books(spark, get_data_dir("sf0.001"))
    nodes = get_physical_plan(
        parse_leaf_rows(books.landed("report_files"), "PL", books.rules)
    ).split("\n\n")
    assert len([node for node in nodes if "from_json" in node]) == 1
    report_df = report_rows(books.landed("report_files"), "PL", books.rules)
    assert "from_json" not in get_physical_plan(report_df) + get_physical_plan(
        unreadable_files(report_df)
    )


@pytest.mark.parametrize("table", ["income_statement", "workforce_summary", "fx_rates"])
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, configure, table
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(getattr(Books(spark, get_data_dir("sf0.001")), table))
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    "step",
    [
        unify_fiscal_years,
        surviving,
        lambda df: replace_from_date(df, df, "pulled_on", ["tenant"]),
    ],
    ids=["fiscal years", "deciding pulls", "cutoffs"],
)
def test_facts_are_not_shuffled_when_joined_to_their_small_aggregates(
    spark, configure, step
):
    facts_df = make_skewed_df(spark).selectExpr(
        "value",
        "'T' AS tenant",
        "5 AS shift_days",
        "string(key % 9) AS pp_name",
        "key % 9 AS week_of",
        "key % 2 AS pulled_on",
        "key % 2 AS fiscal_year",
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    plan = get_physical_plan(step(materialize(facts_df)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_null_item_ids_do_not_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lines_df = spark.range(8000).selectExpr(
        "id AS doc_seq",
        "'T' AS tenant",
        "'Bill' AS entity",
        "'T1' AS acc_id",
        "if(id = 0, 'T2', NULL) AS item_id",
    )
    items_df = spark.sql(
        "SELECT 'T' AS tenant, 'T2' AS item_id, 'T3' AS income_acc_id, 'T4' AS expense_acc_id"
    )
    partition_counts = (
        add_item_accounts(lines_df, items_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("acc_id"))
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 8000
        and max(count for _, count in partition_counts) < 1200
    )


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(1 << 20, 900), (8192, 9000), (512, 0)]
)
def test_bloom_filter_has_no_false_negatives_and_falls_back_to_join_when_too_small(
    spark, max_bytes, most_others
):
    df = spark.range(100_000).selectExpr(
        "concat('T', id) AS key", "id % 10 = 0 AS is_wanted"
    )
    filtered_df = bloom_prefilter(df, df.filter("is_wanted"), ["key"], max_bytes)
    counts = dict(filtered_df.groupBy("is_wanted").count().collect())
    assert counts[True] == 10_000 and counts.get(False, 0) <= most_others


def test_documents_without_recent_postings_are_filtered_before_shuffle(spark):
    books = Books(spark, get_data_dir("sf0.01"))
    assert books.recent_account_map.count() < books.activity_account_map.count() / 3
    ancestors, depth = [], None
    for node in reversed(
        books.recent_account_map._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    ):
        indent = len(node) - len(node.lstrip(" :+-"))
        if (
            "FileScan" in node and "doc_lines" in node
            if depth is None
            else indent < depth
        ):
            ancestors.append(node)
            depth = indent
    assert "_words" in "".join(ancestors).partition("Exchange")[0]


def test_vendor_resolution_does_not_broadcast_vendors_or_name_variants(
    spark, tmp_path, monkeypatch
):
    def capture_input_plans(func):
        return lambda df: plans.append(get_physical_plan(df)) or func(df)

    plans = []
    for name in ("materialize", "connected_components"):
        monkeypatch.setattr(firms, name, capture_input_plans(getattr(firms, name)))
    names = {"1": "Alder Feed", "2": "Aldr Feed"}
    vendors = [
        {"Id": key, "DisplayName": name, "BillAddr": {"Line1": "1 Mill Road"}}
        for key, name in names.items()
    ]
    resolved_df = vendor_resolution(
        spark, landing(tmp_path, entity_pages=[page("Vendor", "2026-03-01", vendors)])
    )
    assert collect_sorted_rows(resolved_df, "vendor_id", "firm_id") == [
        ("T1", "T1"),
        ("T2", "T1"),
    ]
    assert plans and not [
        plan
        for plan in (*plans, get_physical_plan(resolved_df))
        if "BroadcastExchange" in plan
    ]
