"""Tests for the curated ledger, allocation, budgets and statements, on datasets small enough to check by hand."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallybarn import Settings
from tallybarn.plans import finance, quality
from tallybarn.sources.warehouse import Warehouse
from tallybarn.streaming.actuals import stream_monthly_actuals
from tests.support import (
    make_account,
    assert_matches_sql,
    write_landed_file,
    landing,
    money,
    make_posting,
    collect_sorted_rows,
    rule,
    sheet,
    write_minimal_sources,
)


def test_income_statement_derives_subtotals_from_profit_types(spark, tmp_path):
    amounts = {
        "sales": 1000,
        "goods": 400,
        "wages": 100,
        "rent": 50,
        "office": 200,
        "interest": 10,
        "losses": 30,
    }
    postings = [
        make_posting("2024-11-03", f"T{name}", amount, location_name="North")
        for name, amount in amounts.items()
    ]
    postings += [
        make_posting("2024-11-03", "Tlosses", 30, location_name="South"),
        make_posting("2024-11-03", "Tunknown", 5),
    ]
    rules = [rule("pillar", "caseless", "north", "Cattle-Feedlot")]
    output = Warehouse(spark, str(tmp_path / "out"))
    statement_df = finance.income_statement(
        spark,
        write_minimal_sources(tmp_path, rules, ledger_postings=postings),
        output.root,
    )
    assert collect_sorted_rows(
        statement_df.filter("is_derived"),
        "location_name",
        "profit_type",
        "amount_display",
    ) == [
        ("North", "Contribution Margin", 550),
        ("North", "EBITDA", 350),
        ("North", "Gross Margin", 600),
        ("North", "Net Income", 330),
        ("South", "Contribution Margin", 0),
        ("South", "EBITDA", 0),
        ("South", "Gross Margin", 0),
        ("South", "Net Income", -30),
    ]
    assert collect_sorted_rows(
        statement_df.select("fiscal_year", "month_name").distinct()
    ) == [(2025, "November")]
    assert collect_sorted_rows(
        output.read("extracts/income_statement").groupBy("family").count()
    ) == [("Cattle", 11)]


def test_gold_ledger_flips_signs_by_original_and_rerouted_account_and_reports_findings(
    spark, tmp_path
):
    postings = [
        make_posting(
            "2025-01-01",
            "Tgoods",
            100,
            country="USA",
            memo="cost",
            location_name="Old name",
        ),
        make_posting(
            "2025-01-01",
            "Toffice",
            100,
            memo="rerouted to income",
            location_name="Old name ",
        ),
        make_posting(
            "2025-01-01", "Tsales", None, memo="no amount", fx_rate=Decimal("1.4")
        ),
        make_posting("2025-01-01", "Tsales", 1, ledger="GL"),
    ]
    rules = [
        rule("reroute_id", "equals", "Toffice", "Tsales"),
        rule("ledger_location", "equals", "Old name", "North"),
        rule("known_location", "equals", "North", "North"),
    ]
    output = Warehouse(spark, str(tmp_path / "out"))
    ledger_df = finance.gold_ledger(
        spark,
        write_minimal_sources(tmp_path, rules, ledger_postings=postings),
        output.root,
    )
    assert collect_sorted_rows(
        ledger_df, "memo", "location_name", "acc_id", "amount_cad", "amount_display"
    ) == [
        ("cost", "North", "Tgoods", money("-135.67"), money("135.67")),
        ("no amount", "Missing", "Tsales", 0, 0),
        ("rerouted to income", "Old name", "Tsales", -100, -100),
    ]
    assert collect_sorted_rows(output.read("findings/unknown_locations")) == [
        ("Missing",),
        ("Old name ",),
    ]
    assert collect_sorted_rows(output.read("findings/mixed_fx_rates"), "postings") == [
        (1,),
        (2,),
    ]
    assert "split_acc" in output.read("gold_ledger").columns
    assert all(
        map(output.exists, ["gold_accounts", "monthly_actuals", "extracts/gold_ledger"])
    )


def test_job_can_run_without_writing(spark, tmp_path):
    source = write_minimal_sources(
        tmp_path, ledger_postings=[make_posting("2025-01-01", "Tsales", 1)]
    )
    assert (
        finance.gold_ledger(spark, source, str(tmp_path / "out"), write=False).count()
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_rerun_drops_stale_extracts(spark, tmp_path):
    postings = [make_posting("2025-01-01", "Tsales", 7, location_name="North")]
    for run_index, pillar in enumerate(["Grain and Seed", "Produce"]):
        source = write_minimal_sources(
            tmp_path / str(run_index),
            [rule("pillar", "any", "", pillar)],
            ledger_postings=postings,
        )
        extracts_df = finance.segment_exports(spark, source, str(tmp_path / "out"))
        assert_matches_sql(extracts_df, "segment_exports", source)
    assert collect_sorted_rows(
        extracts_df.filter("row_count > 0").select("family").distinct()
    ) == [("Produce",)]


def test_inventory_month_is_latest_prior_month_over_one_third_populated(
    spark, tmp_path
):
    herd_sheet = sheet(
        "herd",
        ["2026-Mar", "2026-Feb", "Location", "2026-Jan"],
        ["1", "1", "Cows", "10"],
        ["1", "1", "Ranch (HD)", "10950"],
        ["1", "tbd", "Ranch (HD)", "1"],
        ["1", "", "Debt (CC)", "-1"],
        ["1", "", "Debt (HD)", "5"],
        ["1"],
    )
    rules = [
        rule("herd_location", "equals", "Cows", "Ranch (CC)"),
        rule("mixed_site", "equals", "Ranch (mixed)", "Ranch"),
        rule("mixed_site", "equals", "Ranch (mixed)", "Ignored"),
        rule("mixed_site", "equals", "Debt", "Debt"),
        rule("mixed_site", "equals", "Uncounted", "Uncounted"),
    ]
    output = Warehouse(spark, str(tmp_path / "out"))
    shares_df = finance.herd_shares(
        spark,
        landing(tmp_path, input_sheets=herd_sheet, business_rules=rules),
        output.root,
    )
    assert collect_sorted_rows(
        shares_df, "site", "inventory_month", "cc_share", "hd_share"
    ) == [
        ("Debt", "2026-Jan", None, None),
        ("Ranch (mixed)", "2026-Jan", money("0.25"), money("0.75")),
        ("Uncounted", "2026-Jan", None, None),
    ]
    assert collect_sorted_rows(
        output.read("findings/sites_without_shares"), "site"
    ) == [("Debt",), ("Uncounted",)]


def write_cattle_sources(source_dir, postings, head_count, head_days):
    herd_sheet = sheet(
        "herd",
        ["Location", "2026-Feb"],
        ["Ranch (CC)", str(head_count)],
        ["Ranch (HD)", str(head_days)],
    )
    site_rules = [
        rule("mixed_site", "equals", site, site) for site in ("Ranch", "Uncounted")
    ]
    return write_minimal_sources(
        source_dir, site_rules, ledger_postings=postings, input_sheets=herd_sheet
    )


def test_allocation_redirects_postings_by_class_or_splits_by_herd_share(
    spark, tmp_path
):
    postings = [
        make_posting(
            "2025-01-01",
            "Tgoods",
            200,
            row_id=1,
            location_name="Ranch",
            class_name="Feedlots",
            memo="hay",
        ),
        make_posting(
            "2025-01-01",
            "Tgoods",
            9,
            row_id=2,
            location_name="Ranch",
            class_name="Cow/Calf:Feedlot",
            memo="vet",
        ),
        make_posting(
            "2025-01-01",
            "Tgoods",
            None,
            row_id=3,
            location_name="Uncounted",
            class_name="cow/calf",
        ),
        make_posting("2025-01-01", "Tgoods", 5, row_id=4, location_name="Uncounted"),
        make_posting(
            "2025-01-01",
            "Tgoods",
            6,
            row_id=5,
            location_name="Elsewhere",
            class_name="Feedlot",
        ),
    ]
    output = Warehouse(spark, str(tmp_path / "out"))
    allocated_df = finance.allocated_ledger(
        spark, write_cattle_sources(tmp_path, postings, 10, 10950), output.root
    )
    assert collect_sorted_rows(
        allocated_df.filter("leg > 0"),
        "row_id",
        "leg",
        "record_type",
        "location_name",
        "memo",
        "amount",
    ) == [
        (1, 1, "SYNTHETIC_SPLIT", "Ranch (CC)", "Split 25.0%-hay", 50),
        (1, 2, "SYNTHETIC_SPLIT", "Ranch (HD)", "Split 75.0%-hay", 150),
        (1, 3, "SYNTHETIC_OFFSET", "Ranch", "Offset-hay", -200),
        (2, 1, "CLASS_DIRECT", "Ranch (HD)", "'feedlot' Class Redirect - vet", 9),
        (2, 2, "CLASS_OFFSET", "Ranch", "Offset-vet", -9),
        (3, 1, "CLASS_DIRECT", "Uncounted (CC)", None, None),
        (3, 2, "CLASS_OFFSET", "Uncounted", None, None),
    ]
    assert allocated_df.filter("leg = 0").count() == len(postings)
    assert collect_sorted_rows(
        output.read("findings/allocation_failures"), "site", "source_net"
    ) == [("Uncounted", 5)]


def test_allocation_legs_sum_to_exactly_zero_despite_rounding(spark, tmp_path):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(-(10**14), 10**14)) / 100 for _ in range(200)
    ] + [Decimal("0.01")]
    postings = [
        make_posting(
            "2025-01-01", "Tgoods", amount, location_name="Ranch", country="USA"
        )
        for amount in amounts
    ]
    source = write_cattle_sources(tmp_path, postings, 770, 783059)
    legs_df = finance.allocated_ledger(spark, source).filter("leg > 0")
    totals_df = legs_df.groupBy("row_id").agg(
        *map(F.sum, ["amount", "amount_adj", "amount_cad", "amount_display"])
    )
    assert collect_sorted_rows(totals_df.drop("row_id").distinct()) == [(0, 0, 0, 0)]
    assert collect_sorted_rows(quality.check_allocation(spark, source), "passed") == [
        (True,),
        (True,),
    ]
    [(share,)] = collect_sorted_rows(
        finance.herd_shares(spark, source).filter("site = 'Ranch'"), "cc_share"
    )
    assert Fraction(share) == round(Fraction(770 * 365, 770 * 365 + 783059), 12)


@pytest.mark.parametrize("job", [finance.monthly_actuals, stream_monthly_actuals])
def test_actuals_apply_cattle_allocation_when_enabled(spark, tmp_path, job):
    source = write_cattle_sources(
        tmp_path,
        [make_posting("2025-01-01", "Tgoods", 200, location_name="Ranch")],
        10,
        10950,
    )
    actuals_df = job(spark, source, settings=Settings(allocate_cattle=True))
    assert collect_sorted_rows(actuals_df, "location_name", "amount_cad") == [
        ("Ranch", 0),
        ("Ranch (CC)", 50),
        ("Ranch (HD)", 150),
    ]


def test_wide_and_legacy_budgets_normalize_to_monthly_lines(spark, tmp_path):
    wide_row = {
        "file_name": "budgets_2026.csv",
        "account_label": "T 500000 Feed",
        "november": money(100),
    }
    legacy_row = {
        "file_name": "budget_long.csv",
        "acc_num": "T1",
        "fiscal_year": 2025,
        "month_name": "May",
    }
    source = landing(
        tmp_path,
        budget_rows=[
            {**wide_row, "location_name": "A", "currency": "USD", "december": money(0)},
            {**wide_row, "currency": "usd", "account_label": "Feed"},
            {**wide_row, "location_name": "Ostwick"},
            {**wide_row, "file_name": "budgets_draft.csv"},
            {**legacy_row, "location_name": "A", "amount_cad": money(7)},
            {**legacy_row, "location_name": "A", "amount_cad": money(-9)},
            {**legacy_row, "location_name": "Yarrowmere (grain)"},
        ],
        setup_lists=[
            make_account("closed", "500000", "Expense", active=False),
            make_account("first", "500000", "Expense"),
            make_account("second", "500000", "Expense"),
        ],
        business_rules=[
            rule(rule_set, "equals", old, new)
            for rule_set in ("budget_location", "legacy_location")
            for old, new in ("AB", "BC")
        ],
    )
    assert collect_sorted_rows(finance.budget_lines(spark, source)) == [
        (None, None, "Unsuccessful", 2026, "November", 100),
        ("B", "T500000", "Tfirst", 2026, "November", money("135.67")),
        ("C", "T1", "Unsuccessful", 2025, "May", -9),
        ("C", "T1", "Unsuccessful", 2025, "May", 7),
    ]
    assert collect_sorted_rows(quality.unmapped_budget(spark, source)) == [
        ("C", 2025, "T1", 7, 1)
    ]


def test_unit_rollup_sums_distinct_members_of_parent_ranch(spark, tmp_path):
    unit_rows = [
        ["999", "Parent"],
        ["10", "\tEast "],
        ["77", "East"],
        ["tbd", "West"],
        ["0", "Office"],
        ["5", " "],
    ]
    rules = [
        rule("ranch_parent", "equals", member, "Parent")
        for member in ("East", "East", "West", "Parent", "Sold")
    ]
    source = landing(
        tmp_path,
        input_sheets=sheet("units", ["Unit", "Location"], *unit_rows),
        business_rules=rules,
    )
    assert collect_sorted_rows(finance.unit_rollup(spark, source)) == [
        ("East", 10.0, 0),
        ("Office", 1.0, 0),
        ("Parent", 10.0, 2),
        ("West", None, 0),
    ]


def test_ytd_variance_starts_in_november_and_covers_only_budgeted_years(
    spark, tmp_path
):
    budget = {
        "file_name": "budgets_2026.csv",
        "location_name": "North",
        "account_label": "T 400000 sales",
    }
    postings = [
        make_posting(txn_date, "Tsales", 150, location_name="North")
        for txn_date in ("2025-11-05", "2025-10-31")
    ]
    source = write_minimal_sources(
        tmp_path,
        ledger_postings=postings,
        budget_rows=[{**budget, "december": money(100)}],
    )
    variance_df = finance.budget_variance_ytd(spark, source).filter(
        "profit_type = 'Net Income'"
    )
    monthly_rows = collect_sorted_rows(
        variance_df, "fiscal_year", "fiscal_month", "variance", "variance_ytd_ratio"
    )
    assert monthly_rows == [
        (2026, 1, 150, None),
        (2026, 2, -100, 0.5),
        *[(2026, month, 0, 0.5) for month in range(3, 13)],
    ]


def test_rule_usage_counts_no_postings_for_shadowed_rule(spark, tmp_path):
    rules = [
        rule("ledger_location", "equals", "Old", "North "),
        rule("pillar", "equals", "North", "Grain"),
        rule("pillar", "contains", "north", "Shadowed"),
    ]
    postings = [
        make_posting("2025-01-01", "Tsales", 1, location_name=name)
        for name in ("Old", "North", None)
    ]
    usage_df = quality.ledger_rule_usage(
        spark, write_minimal_sources(tmp_path, rules, ledger_postings=postings)
    )
    assert collect_sorted_rows(usage_df, "outcome", "postings") == [
        ("Grain", 2),
        ("North ", 1),
        ("Shadowed", 0),
    ]


def test_rule_usage_counts_reroutes_enabled_by_overrides(spark, tmp_path):
    rules = [
        rule("ledger_override", "equals", "North", "U", set_field="tenant"),
        rule("ledger_override", "equals", "Nowhere", "Dead", set_field="pillar"),
        rule("reroute_id", "equals", "Tsales", "Trent", tenant="U"),
    ]
    postings = [
        make_posting("2025-01-01", "Tsales", 1, location_name=name)
        for name in ("North", "North", "South")
    ]
    source = write_minimal_sources(tmp_path, rules, ledger_postings=postings)
    usage_df = quality.ledger_rule_usage(spark, source)
    assert collect_sorted_rows(usage_df, "outcome", "postings") == [
        ("Dead", 0),
        ("Trent", 2),
        ("U", 2),
    ]
    assert (
        finance.gold_ledger(spark, source, write=False)
        .filter("acc_id = 'Trent'")
        .count()
        == 2
    )


def test_duplicate_account_record_does_not_fan_out_postings(spark, tmp_path):
    source = write_minimal_sources(
        tmp_path, ledger_postings=[make_posting("2025-01-01", "Tgoods", 7)]
    )
    write_landed_file(
        tmp_path, "setup_lists", [make_account("goods", "400001", "Cost of Goods Sold")]
    )
    assert collect_sorted_rows(
        finance.commodity_margins(spark, source), "goods_cost", "gross_margin"
    ) == [(7, -7)]
    rollup_df = finance.hierarchy_rollup(spark, source)
    assert collect_sorted_rows(
        rollup_df, "depth", "postings", "own_amount", "total_amount"
    ) == [
        (1, 1, 0, -7),
        (2, 1, 0, -7),
        (3, 1, 0, -7),
        (4, 1, -7, -7),
    ]
