"""Tests for results with no SQL reference: sketches are checked against exact values, and models on held-out rows."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tallybarn.plans import analysis, learning
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    connect_duckdb,
    get_data_dir,
    day,
    make_document,
    landing,
    line,
    money,
    page,
    make_posting,
    collect_sorted_rows,
    rule,
    write_minimal_sources,
)


def test_approx_quantiles_have_rank_error_within_half_percent(spark):
    source = get_data_dir("sf0.1")
    exact = connect_duckdb(source).sql(
        """SELECT acc_id, year(txn_date + INTERVAL 2 MONTH), list(abs(amount) ORDER BY abs(amount))
        FROM ledger_postings WHERE ledger = 'PL' AND amount IS NOT NULL GROUP BY ALL"""
    )
    amounts_by_group = {
        (acc_id, year): amounts for acc_id, year, amounts in exact.fetchall()
    }
    for acc_id, year, posting_count, *estimates in collect_sorted_rows(
        analysis.approx_amount_quantiles(spark, source)
    ):
        amounts = amounts_by_group.pop((acc_id, year))
        assert posting_count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert max_rank >= math.floor((quantile - 0.005) * posting_count)
            assert min_rank <= math.ceil((quantile + 0.005) * posting_count) + 1
    assert not amounts_by_group


def test_distinct_counts_are_within_five_percent(spark):
    source = get_data_dir("sf0.1")
    exact = connect_duckdb(source).sql(
        """SELECT tenant, date_trunc('month', txn_date)::DATE AS month_start, count(*),
            count(DISTINCT party_id), count(DISTINCT txn_id),
            list_unique(flatten(list(list(party_id)) OVER (
                PARTITION BY tenant ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)))
        FROM ledger_postings WHERE ledger = 'GL' GROUP BY tenant, month_start"""
    )
    approx_rows = collect_sorted_rows(analysis.approx_active_parties(spark, source))
    for approx_row, exact_row in zip(
        approx_rows, sorted(exact.fetchall()), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_sketches_handle_nulls_empty_ids_missing_months_and_max_amount(spark, tmp_path):
    max_amount = "9999999999999999.99"
    parties = [
        ("2024-01-31", ""),
        ("2024-01-01", "a"),
        ("2024-01-01", "a"),
        ("2024-12-01", None),
        ("2025-01-01", None),
    ]
    postings = [
        make_posting(txn_date, "T1", 1, ledger="GL", party_id=party)
        for txn_date, party in parties
    ]
    source = landing(
        tmp_path,
        ledger_postings=[*postings, make_posting("2024-01-01", "T1", f"-{max_amount}")],
    )
    active_parties_df = analysis.approx_active_parties(spark, source)
    assert [row[2:] for row in collect_sorted_rows(active_parties_df)] == [
        (3, 2, 0, 2),
        (1, 0, 0, 2),
        (1, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        analysis.approx_amount_quantiles(spark, source), "p99"
    ) == [(money(max_amount),)]


@pytest.mark.parametrize(
    ("job", "metrics", "is_right", "margin"),
    [
        (
            learning.learn_expense_account,
            "expense_account",
            "acc_id = predicted_acc_id",
            0.3,
        ),
        (
            learning.learn_cattle_class,
            "cattle_class",
            "if(data_split = 'test', label = predicted, NULL)",
            0.2,
        ),
    ],
    ids=["expense account", "cattle class"],
)
def test_classifiers_outperform_majority_class_baseline(
    spark, tmp_path, job, metrics, is_right, margin
):
    predictions_df = job(spark, get_data_dir("sf0.1"), str(tmp_path))
    metrics_row = Warehouse(spark, str(tmp_path)).read(f"metrics/{metrics}").first()
    assert metrics_row.scored > 500
    assert metrics_row.accuracy > metrics_row.baseline_accuracy + margin
    assert predictions_df.selectExpr(f"avg(int({is_right}))").first()[
        0
    ] == pytest.approx(metrics_row.accuracy)


def test_expense_account_classifier_trains_only_on_same_tenant_history(spark, tmp_path):
    def make_bill(number, txn_date, description, account_ref, tenant="T"):
        expense = line(
            None, description=description, account_expense={"account_ref": account_ref}
        )
        return make_document(
            "Bill",
            str(number),
            expense,
            txn_date=day(txn_date),
            tenant=tenant,
            doc_seq=number,
        )

    train_bills = [
        make_bill(
            n, "2025-02-28", *(("Diesel", "fuel") if n < 5 else ("Hay bales", "feed"))
        )
        for n in range(12)
    ]
    results = []
    for label in ("fuel", "never seen"):
        descriptions = ["DIESEL " * 5000, "more hay", None]
        holdout_bills = [
            make_bill(20 + n, "2025-03-01", text, label)
            for n, text in enumerate(descriptions)
        ]
        documents = [
            *train_bills,
            *holdout_bills,
            make_bill(30, "2025-03-01", "Diesel", label, tenant="U"),
        ]
        predictions_df = learning.learn_expense_account(
            spark, landing(tmp_path / label, txn_documents=documents)
        )
        results.append(
            collect_sorted_rows(
                predictions_df, "doc_seq", "predicted_acc_id", "confidence"
            )
        )
    assert results[0] == results[1]
    assert [predicted for _, predicted, _ in results[0]] == [
        "Tfuel",
        "Tfeed",
        "Tfeed",
        None,
    ]
    assert all(0 <= confidence <= 1 for *_, confidence in results[0])


def test_cattle_classifier_predicts_equal_probabilities_without_training_labels(
    spark, tmp_path
):
    postings = [
        make_posting(
            "2025-03-01", "Tgoods", 1, location_name="Ranch", class_name="cow/calf"
        ),
        make_posting("2024-03-01", "Tgoods", 1, location_name="Ranch"),
        make_posting(
            "2024-03-01", "Tgoods", 1, location_name="Elsewhere", class_name="cow/calf"
        ),
    ]
    source = write_minimal_sources(
        tmp_path,
        [rule("mixed_site", "equals", "Ranch", "Ranch")],
        ledger_postings=postings,
    )
    predictions_df = learning.learn_cattle_class(spark, source)
    assert collect_sorted_rows(predictions_df, "data_split", "feedlot_probability") == [
        ("test", 0.5),
        ("unlabelled", 0.5),
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, tmp_path):
    learning.forecast_monthly_actuals(spark, get_data_dir("sf0.1"), str(tmp_path))
    metrics_row = Warehouse(spark, str(tmp_path)).read("metrics/budget_draft").first()
    assert metrics_row.forecast_error < 0.85 * metrics_row.last_year_error


def test_forecast_extrapolates_seasonality_and_trend_without_target_year_leakage(
    spark, tmp_path
):
    def compute_sales(fiscal_year, month):
        return (300 if month == 7 else 100) * (fiscal_year - 2019)

    postings = [
        make_posting(
            f"{year - (month > 10)}-{month:02d}-15",
            "Tsales",
            compute_sales(year, month),
            location_name="Steady",
        )
        for year in range(2021, 2025)
        for month in range(1, 13)
    ]
    postings += [
        make_posting("2025-07-01", "Tsales", 10**9, location_name="Steady"),
        make_posting("2025-07-01", "Tsales", 5, location_name="Opened this year"),
        make_posting("2022-07-01", "Tgoods", None, location_name="Dormant"),
    ]
    forecast_df = learning.forecast_monthly_actuals(
        spark, write_minimal_sources(tmp_path, ledger_postings=postings)
    )
    forecasts = collect_sorted_rows(
        forecast_df, "location_name", "month_start", "forecast"
    )
    assert len(forecasts) == 24
    for location, month_start, forecast in forecasts:
        assert forecast == pytest.approx(
            compute_sales(2025, month_start.month) if location == "Steady" else 0
        )


def test_vendor_resolution_matches_spelling_variants_but_not_on_name_alone(
    spark, tmp_path
):
    # Names, streets and phone numbers are synthetic.
    records = [
        ("T", "1", "Alder Feed & Seed Ltd.", "1 Mill Road", None),
        ("U", "1", "ALDER FEED AND SEED, INC. (USD)", None, "(306) 555-0101"),
        ("V", "1", "Aldr Feed & Seed", "1 Mill Rd.", None),
        ("W", "1", "Aldre Feed & Seed", None, "+1 306-555-0101"),
        ("T", "2", "Birch Haulage", "1 Mill Road", None),
        ("U", "2", "Birch Haulage Ltd", "1 Mill Road", None),
        ("V", "2", "Birch Haulage", "9 Far Street", None),
        ("W", "2", "Birch Haulage", None, None),
        ("T", "3", None, None, None),
        ("U", "3", "(old)", None, None),
    ]
    pages = [
        page(
            "Vendor",
            "2026-03-01",
            [
                {
                    "Id": i,
                    "DisplayName": name,
                    "BillAddr": {"Line1": street},
                    "PrimaryPhone": {"FreeFormNumber": phone},
                }
            ],
            tenant,
        )
        for tenant, i, name, street, phone in records
    ]
    documents = [
        make_document("Bill", "1", vendor_ref="1", total_amt=money(999)),
        make_document("Bill", "1", vendor_ref="1", total_amt=money(50)),
        make_document("VendorCredit", "2", line(20), vendor_ref="1"),
        make_document(
            "Purchase",
            "3",
            line(100),
            tenant="U",
            party_ref="1",
            party_type="VENDOR",
            currency_ref="USD",
        ),
        make_document("Purchase", "4", line(7), party_ref="1", party_type="Employee"),
    ]
    firms_df = analysis.vendor_resolution(
        spark, landing(tmp_path, entity_pages=pages, txn_documents=documents)
    )
    assert dict(collect_sorted_rows(firms_df, "vendor_id", "firm_id")) == {
        **dict.fromkeys(["T1", "U1", "V1", "W1"], "T1"),
        **dict.fromkeys(["T2", "U2"], "T2"),
        **{unmatched_id: unmatched_id for unmatched_id in ["V2", "W2", "T3", "U3"]},
    }
    assert collect_sorted_rows(
        firms_df.filter("vendor_id = 'T1'"),
        "spend_cad",
        "firm_tenants",
        "firm_spend_cad",
    ) == [(30, 4, money("165.67"))]
