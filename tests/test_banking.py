"""Tests for matching bank postings and suggesting documents for unmatched postings."""

import random
from collections import defaultdict
from itertools import combinations

from tallybarn.banking.subsets import find_subset_sum_matches
from tests.support import (
    day,
    line,
    make_posting,
)


def make_bank_posting(txn_type, txn_id, amount, txn_date="2025-06-02", **kwargs):
    return make_posting(
        txn_date,
        "Tbank",
        amount,
        ledger="GL",
        txn_type=txn_type,
        txn_id=txn_id,
        **kwargs,
    )


def booked(account_ref, amount=1):
    return line(amount, account_expense={"account_ref": account_ref})


def test_subset_sum_search_matches_brute_force(spark):
    rng, window_size = random.Random(0), 7
    bills = {
        str(party): [rng.randrange(1, 300) for _ in range(party)]
        for party in (1, 2, 6, 7, 25)
    }
    payments = [
        (party, rng.randrange(28), rng.randrange(2, 700))
        for party in bills
        for _ in range(80)
    ]
    payments += [("2", 0, sum(bills["2"])), ("1", 0, 2 * bills["1"][0])]

    def make_df(rows, amount_col, date_col):
        df = spark.createDataFrame(
            rows, "row_id long, party_id string, day int, amount int"
        )
        derived_exprs = [
            f"date_add('2025-01-01', day) AS {date_col}",
            f"CAST(amount AS DECIMAL(18, 2)) AS {amount_col}",
        ]
        literal_exprs = ["'T' AS tenant", "true AS is_outgoing", "'Bill' AS entity"]
        return df.selectExpr("row_id", "party_id", *literal_exprs, *derived_exprs)

    def has_matching_subset(party, day_offset, amount):
        end = max(min(day_offset + 1, len(bills[party])), window_size)
        in_window = bills[party][end - window_size : end]
        outside_window = bills[party][: end - window_size] + bills[party][end:]
        sums = {
            sum(subset)
            for n in range(2, window_size + 1)
            for subset in combinations(in_window, n)
        }
        return amount in sums | {a + b for a in in_window for b in outside_window}

    daily_bills = [
        (n, party, n, amount)
        for party in bills
        for n, amount in enumerate(bills[party])
    ]
    documents_df = make_df(daily_bills, "open_amount", "doc_date")
    payments_df = make_df(
        [(n, *payment) for n, payment in enumerate(payments)], "size", "txn_date"
    )
    matches = defaultdict(dict)
    for row in find_subset_sum_matches(
        payments_df, documents_df.withColumnRenamed("row_id", "doc_txn_id"), window_size
    ).collect():
        matches[row.row_id][row.doc_txn_id] = row.open_amount
    assert {n: sum(amounts.values()) for n, amounts in matches.items()} == {
        n: payment[-1]
        for n, payment in enumerate(payments)
        if has_matching_subset(*payment)
    }
