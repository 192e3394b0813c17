"""Tests on small datasets whose expected results were calculated by hand, independently of the reference SQL."""

from datetime import UTC, datetime

import pytest

from tallybarn.plans import accounting, finance, quality, timekeeping, workforce
from tests.support import (
    day,
    make_document,
    landing,
    line,
    money,
    page,
    make_posting,
    collect_sorted_rows,
    rule,
    sheet,
    write_minimal_sources,
    make_timesheet,
)
from tests.test_ledgers import data, report, section

EVENING = "2025-01-01T20:00:00-08:00"


def test_general_ledger_drops_opening_balances_and_normalizes_bill_payment_types(
    spark, tmp_path
):
    def make_entry(txn_date, txn_type, amount):
        return data(
            txn_date,
            (txn_type, "9"),
            "12",
            "No",
            ("Mill", "5"),
            "",
            ("Payables", "20"),
            amount,
            "7.00",
        )

    rows = [
        make_entry("Beginning Balance", "", ""),
        make_entry("2026-01-02", "Bill Payment (Cheque)", "-.50"),
    ]
    rows += [make_entry("2026-01-03", "Bill Payment (Check)", "")]
    files = [
        report(
            "GL", "2026-01-01", section({"value": "400001 Goods", "id": "goods"}, *rows)
        )
    ]
    source = write_minimal_sources(
        tmp_path, [rule("country", "any", "", "USA", tenant="T")], report_files=files
    )
    ledger_df = accounting.silver_general_ledger(spark, source)
    common_values = (
        "BillPaymentCheck",
        "T9",
        "T-12",
        "No",
        "Mill",
        "T5",
        None,
        "Payables",
        "T20",
        "Tgoods",
        "T400001",
    )
    assert collect_sorted_rows(ledger_df.drop("file_id", "tenant", "fx_rate")) == [
        (
            2,
            "USA",
            day("2026-01-02"),
            *common_values,
            " Goods",
            money("-0.5"),
            7,
            money("0.5"),
            money("0.67835"),
        ),
        (3, "USA", day("2026-01-03"), *common_values, " Goods", None, 7, 0, 0),
    ]


def test_cash_and_journal_lines_map_party_ids_by_party_type(spark, tmp_path):
    payee = {"party_ref": "5", "party_type": "employee"}
    payer = {
        "account_ref": "4",
        "party_ref": "6",
        "party_type": "CUSTOMER",
        "payment_method_ref": "2",
    }
    entry = {
        "posting_type": "Credit",
        "account_ref": "8",
        "department_ref": "1",
        "class_ref": "2",
        "party_ref": "3",
    }
    purchase_lines = [
        line(9, detail_type="SubTotalLineDetail"),
        line(5, id="a", account_expense={"account_ref": "3"}),
    ]
    documents = [
        make_document(
            "Purchase",
            "1",
            *purchase_lines,
            **payee,
            bank_account_ref="7",
            doc_number="nan"
        ),
        make_document(
            "Deposit",
            "2",
            line(8, id="b", deposit=payer),
            party_ref="x",
            party_type="Vendor",
            doc_number="44",
        ),
        make_document(
            "JournalEntry",
            "3",
            line(2, id="0", journal=entry | {"party_type": "vendor"}),
            line(2, id="1", journal=entry | {"party_type": " Vendor"}),
            updated=EVENING,
        ),
    ]
    source = landing(tmp_path, txn_documents=documents)
    party_cols = ("vendor_id", "customer_id", "employee_id")
    cash_cols = (
        "line_key",
        "line_pos",
        "doc_number",
        "bank_acc_id",
        "acc_id",
        "payment_id",
        *party_cols,
        "amount",
    )
    assert collect_sorted_rows(
        accounting.fact_cash_lines(spark, source), *cash_cols
    ) == [
        ("D-T2-b", 1, "T-44", None, "T4", "T2", None, "T6", None, 8),
        ("P-T1-a", 2, None, "T7", "T3", None, None, None, "T5", 5),
    ]
    journal_cols = (
        "line_key",
        "posting_type",
        "acc_id",
        "farm_id",
        "class_id",
        *party_cols,
        "amount",
        "last_update_date",
    )
    assert collect_sorted_rows(
        accounting.fact_journal_lines(spark, source), *journal_cols
    ) == [
        ("J-T3-0", "Credit", "T8", "T1", "T2", "T3", None, None, 2, day("2025-01-02")),
        ("J-T3-1", "Credit", "T8", "T1", "T2", None, None, None, 2, day("2025-01-02")),
    ]


def test_items_and_customers_are_flattened_with_prefixed_ids_and_untrimmed_names(
    spark, tmp_path
):
    item = {
        "Id": "1",
        "Name": " Oats",
        "Description": "",
        "Level": 2,
        "SubItem": True,
        "ParentRef": {"value": "9"},
    }
    item |= {
        "IncomeAccountRef": {"value": "4"},
        "MetaData": {"CreateTime": EVENING, "LastUpdatedTime": "soon"},
    }
    customer = {
        "Id": "2",
        "DisplayName": "Short",
        "FullyQualifiedName": "Mill:East",
        "Balance": 1.5,
    }
    customer |= {
        "SalesTermRef": {"value": "3"},
        "BillAddr": {"Id": "8", "City": ""},
        "Mobile": {"FreeFormNumber": "0"},
    }
    pages = [
        page("Item", "2026-01-01", [item, item]),
        page("Customer", "2026-01-01", [customer]),
    ]
    source = landing(tmp_path, entity_pages=pages)
    assert collect_sorted_rows(
        accounting.dim_item(spark, source).drop("page_id", "tenant", "pulled_on")
    ) == [
        (
            position,
            "T1",
            " Oats",
            None,
            None,
            None,
            None,
            None,
            "T4",
            None,
            True,
            "T9",
            2,
            day("2025-01-02"),
            None,
        )
        for position in (1, 2)
    ]
    assert collect_sorted_rows(
        accounting.dim_customer(spark, source).drop("page_id", "tenant", "pulled_on")
    ) == [
        (
            1,
            "T2",
            "Mill:East",
            None,
            money("1.5"),
            None,
            "T3",
            "8",
            *[None] * 6,
            "0",
            None,
            None,
        )
    ]


def test_only_class_members_keep_parent_id(spark, tmp_path):
    base_record = {
        "tenant": "T",
        "list_id": "1",
        "short_name": " a ",
        "parent_ref": "2",
        "create_time": EVENING,
    }
    entities = enumerate(["Class", "Department", "Term", "Account"])
    source = landing(
        tmp_path,
        setup_lists=[
            {"record_no": n, "entity": entity, **base_record} for n, entity in entities
        ],
    )
    members_df = accounting.dim_class_farm_term(spark, source)
    assert collect_sorted_rows(
        members_df, "dimension", "parent_id", "member_id", "member_name", "create_date"
    ) == [
        (*dim_and_parent, "T1", " a ", day("2025-01-02"))
        for dim_and_parent in (("Class", "T2"), ("Farm", None), ("Term", None))
    ]


def test_jobcodes_upsert_takes_all_fields_from_latest_record(spark, tmp_path):
    newer = {"1": {"id": 1, "name": "Haying"}, "3": {"name": "No id"}}
    older = {
        "1": {"id": 1, "name": "Hay", "type": "regular"},
        "2": {"id": 2, "name": "Leave", "active": False},
    }
    pages = [
        page("jobcodes", "2026-02-01", newer, "HighRange"),
        page("jobcodes", "2026-01-01", older, "HighRange"),
    ]
    assert collect_sorted_rows(
        timekeeping.jobcodes_upsert(spark, landing(tmp_path, entity_pages=pages)).drop(
            "tenant"
        )
    ) == [
        ("HR1", "HR", "Haying", None, None),
        ("HR2", "HR", "Leave", None, False),
    ]


def test_commodity_rules_apply_in_order_and_budgets_skip_tenant_rules(spark, tmp_path):
    rules = [
        rule("commodity", "contains", "ALE", "Barley", tenant="T"),
        rule("commodity", "contains", "ges", "Labour"),
        rule("commodity", "contains", "wa", "Water"),
        rule("budget_commodity", "equals", "Labour", "Crew"),
    ]
    budget = [
        {"file_name": "budgets_2026.csv", "account_label": label}
        for label in ("WAGES", "WAGES", "sales", None)
    ]
    source = write_minimal_sources(tmp_path, rules, budget_rows=budget)
    classified_df = finance.gold_accounts(spark, source).filter("commodity <> 'Others'")
    assert collect_sorted_rows(classified_df, "acc_id", "commodity") == [
        ("Tsales", "Barley"),
        ("Twages", "Labour"),
    ]
    assert collect_sorted_rows(finance.budget_commodities(spark, source)) == [
        ("WAGES", "Crew", 2),
        ("sales", "Others", 1),
    ]


def test_revaluation_at_spot_and_daily_rates(spark, tmp_path):
    postings = [
        make_posting("2026-01-01", "Tgoods", 100, country="USA"),
        make_posting("2026-01-20", "Tunknown", 1000, country="USA"),
        make_posting("2026-01-20", "Tgoods", None, country="USA", ledger="GL"),
        make_posting("2026-01-20", "Tgoods", 5),
    ]
    quote = {
        "pair": "USDCAD",
        "provider": "bank",
        "provider_rank": 1,
        "quoted_at": datetime(2026, 1, 10, tzinfo=UTC),
    }
    source = write_minimal_sources(
        tmp_path, ledger_postings=postings, fx_quotes=[quote | {"rate": money("1.4")}]
    )
    assert collect_sorted_rows(
        finance.ledger_revalue(spark, source), "amount_adj", "amount_cad", "fx_change"
    ) == [
        (-100, money("-135.67"), money("-5.67")),
        (-5, -5, 0),
        (0, 0, 0),
        (1000, money("1356.7"), money("56.7")),
    ]
    assert collect_sorted_rows(finance.fx_dated_revaluation(spark, source)) == [
        (
            "T",
            day("2026-01-01"),
            2,
            900,
            money("1221.03"),
            money("1264.33"),
            money("-43.3"),
        )
    ]


def test_allocation_moves_income_between_segments(spark, tmp_path):
    rules = [
        rule("mixed_site", "equals", "Mixed", "Home"),
        rule("pillar", "equals", "Mixed", "Cattle"),
    ]
    herd = sheet(
        "herd", ["Location", "2026-Feb"], ["Home (CC)", "1"], ["Home (HD)", "1095"]
    )
    postings = [
        make_posting("2025-01-01", "Tsales", 100, location_name="Mixed"),
        make_posting(
            "2025-01-01", "Tgoods", 30, location_name="Mixed", class_name="Feedlot"
        ),
    ]
    source = write_minimal_sources(
        tmp_path, rules, ledger_postings=postings, input_sheets=herd
    )
    net_income_df = finance.allocated_income_statement(spark, source).filter(
        "profit_type = 'Net Income'"
    )
    assert collect_sorted_rows(
        net_income_df, "pillar", "amount_before", "amount_after"
    ) == [
        ("Cattle", 70, 0),
        ("Cattle-CowCalf", 0, 25),
        ("Cattle-Feedlot", 0, 45),
    ]


@pytest.fixture(scope="module")
def farm(tmp_path_factory):
    """Write sources for North (wages, hours, acres), South (wages in two segments) and West (acres and budget only)."""
    rules = [
        rule("unit_location", "equals", "Old North", "North"),
        rule("known_location", "equals", "North", "known"),
        rule("pillar", "equals", "North", "Grain"),
        rule(
            "ledger_override", "equals", "South", "Seed", set_field="pillar", tenant="U"
        ),
        rule("group_location", "equals", "Crew", "North"),
    ]
    wages = [("T", "North", 60), ("T", "South", 5), ("U", "South", 2)]
    periods = sheet(
        "pay_periods",
        ["Cycle", "PP", "START", "END"],
        ["2025", "5", "2025-02-24", "2025-03-09"],
    )
    units = sheet(
        "units",
        ["Unit", "Location"],
        ["13", " Old North "],
        ["0", "West"],
        ["many", ""],
    )
    budget = {
        "file_name": "budgets_2026.csv",
        "location_name": "West ",
        "currency": "USD",
        "may": money(100),
    }
    return write_minimal_sources(
        tmp_path_factory.mktemp("farm"),
        rules,
        ledger_postings=[
            make_posting(
                "2025-03-07", "Twages", amount, tenant=tenant, location_name=loc
            )
            for tenant, loc, amount in wages
        ],
        input_sheets=periods + units,
        budget_rows=[budget | {"account_label": "T 400002 wages"}],
        timesheet_pulls=[
            make_timesheet(sheet_id, "2025-03-10", "2025-03-04") for sheet_id in "abc"
        ],
        entity_pages=[
            page("users", "2025-03-10", {"1": {"id": 1, "group_id": 4}}, "HighRange"),
            page(
                "groups",
                "2025-03-10",
                {"4": {"id": 4, "name": "Crew", "active": True}},
                "HighRange",
            ),
        ],
    )


def test_unit_locations_are_trimmed_then_renamed(spark, farm):
    expected = [
        (1, "North", 13, "Grain"),
        (2, "West", 0, "Unclassified"),
        (3, None, None, "Missing"),
    ]
    assert collect_sorted_rows(finance.unit_table(spark, farm)) == expected


def test_budgets_and_actuals_are_unioned_using_location_segment(spark, farm):
    assert collect_sorted_rows(
        finance.budget_vs_actual(spark, farm, write=False).drop("acc_num", "fx_rate")
    ) == [
        ("Actual", "North", "Grain", "Twages", 2025, "March", 60),
        ("Actual", "South", "Unclassified", "Twages", 2025, "March", 7),
        ("Budget", "West", "Unclassified", "Twages", 2026, "May", money("135.67")),
    ]


def test_hours_and_labour_cost_per_pay_period(spark, farm):
    assert collect_sorted_rows(workforce.pay_period_dimension(spark, farm)) == [
        ("25-PP05", 5, 2025, 2025, 2025)
    ]
    assert collect_sorted_rows(workforce.hours_period_summary(spark, farm)) == [
        ("North", "25-PP05", "Grain", 2025, 3, 13, 6)
    ]
    assert collect_sorted_rows(workforce.labour_cost_per_hour(spark, farm)) == [
        ("North", "25-PP05", 60, 3, 20, "both"),
        ("South", "25-PP05", 7, None, None, "payroll_only"),
    ]


def test_location_in_two_segments_fails_payroll_grain_check(spark, farm):
    assert collect_sorted_rows(quality.check_grain(spark, farm)) == [
        ("hours_location", 1, 1, 0, True),
        ("hours_period", 1, 1, 0, True),
        ("payroll_location", 2, 3, 1, False),
        ("payroll_period", 2, 3, 1, False),
        ("statement", 3, 3, 0, True),
    ]


def test_coverage_gaps_list_locations_missing_from_a_source(spark, farm):
    assert collect_sorted_rows(quality.location_coverage_gaps(spark, farm)) == [
        ("actual_not_budget", "North"),
        ("actual_not_budget", "South"),
        ("budget_not_actual", "West "),
        ("ledger_not_known", "South"),
        ("payroll_not_units", "South"),
        ("units_not_hours", "West"),
        ("units_not_payroll", "West"),
    ]
