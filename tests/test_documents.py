"""Tests for line-level fact tables and document-based quality checks and analyses."""

from tallybarn.plans import accounting, analysis, quality
from tests.support import (
    assert_matches_sql,
    day,
    make_document,
    landing,
    line,
    money,
    page,
    make_posting,
    collect_sorted_rows,
    rule,
)


def item(item_id, parent=None, **references):
    ref_fields = {"ParentRef": parent, **references}
    return {"Id": item_id} | {
        field: {"value": value} for field, value in ref_fields.items() if value
    }


def make_payment_links(*payment_ids, txn_type="Payment"):
    return [{"txn_id": payment_id, "txn_type": txn_type} for payment_id in payment_ids]


def test_sales_lines_exclude_non_detail_lines_and_use_latest_item_record(
    spark, tmp_path
):
    sales_item = {"item_ref": "1"}
    lines = [
        line(1, id="a", detail_type="SalesItemLineDetail", sales_item=sales_item),
        line(2, detail_type="SubTotalLineDetail"),
        line(3, id=None),
        None,
        line(5, id="b", sales_item={"item_ref": "unknown"}),
    ]
    pages = [
        page(
            "Item",
            "2026-03-01",
            [item("1", IncomeAccountRef="edited"), item("1", IncomeAccountRef="40")],
        ),
        page("Item", "2026-02-01", [item("1", IncomeAccountRef="stale")]),
    ]
    documents = [
        make_document(
            "Invoice",
            "9",
            *lines,
            linked_txn=[None, *make_payment_links(None, "77", "77")],
        ),
        make_document("CreditMemo", "10", line(6, id="c", sales_item=sales_item)),
        make_document("Invoice", "11", doc_lines=None),
    ]
    source = landing(tmp_path, txn_documents=documents, entity_pages=pages)
    assert collect_sorted_rows(
        accounting.fact_sales_lines(spark, source), "line_key", "line_pos", "acc_id"
    ) == [
        ("C-T10-c", 1, None),
        ("I-T9-a", 1, "T40"),
        ("I-T9-b", 5, None),
    ]
    assert collect_sorted_rows(
        accounting.linked_transactions(spark, source),
        "line_pos",
        "link_pos",
        "linked_id",
    ) == [
        (1, 3, "T77"),
        (1, 4, "T77"),
        (5, 3, "T77"),
        (5, 4, "T77"),
    ]


def test_item_account_overrides_bill_line_account_even_when_null(spark, tmp_path):
    line_account = {"account_ref": "own"}
    lines = [
        line(n, account_expense=line_account, item_expense={"item_ref": ref})
        for n, ref in enumerate([None, "1", "2"])
    ]
    source = landing(
        tmp_path,
        txn_documents=[
            make_document("Bill", "1", *lines),
            make_document("VendorCredit", "2", lines[1]),
        ],
        entity_pages=[
            page("Item", "2026-03-01", [item("1", ExpenseAccountRef="50"), item("2")])
        ],
    )
    assert collect_sorted_rows(
        accounting.fact_payable_lines(spark, source), "entity", "line_pos", "acc_id"
    ) == [
        ("Bill", 1, "Town"),
        ("Bill", 2, "T50"),
        ("Bill", 3, None),
        ("VendorCredit", 1, "Town"),
    ]


def test_unbalanced_documents_are_quarantined(spark, tmp_path):
    debit, credit = (
        {"journal": {"posting_type": posting_type}}
        for posting_type in ("Debit", "Credit")
    )
    documents = [
        make_document(
            "Bill", "a cent off", line("9.99"), line(None), total_amt=money(10)
        ),
        make_document("Bill", "two cents off", line("9.98"), total_amt=money(10)),
        make_document("Bill", "no total", line(1)),
        make_document(
            "Bill",
            "only text",
            line(10, detail_type="DescriptionOnly"),
            total_amt=money(10),
        ),
        make_document(
            "JournalEntry", "balanced", line(5, **debit), line(5, **credit), line(7)
        ),
        make_document("JournalEntry", "lopsided", line(5, **debit)),
    ]
    findings_df = quality.document_balance_check(
        spark, landing(tmp_path, txn_documents=documents)
    )
    assert collect_sorted_rows(
        findings_df, "doc_id", "finding", "expected", "found"
    ) == [
        ("lopsided", "unbalanced", 5, 0),
        ("only text", "no_lines", 10, 0),
        ("two cents off", "total_differs", 10, money("9.98")),
    ]


def test_duplicate_bills_match_previous_bill_within_thirty_days(spark, tmp_path):
    def make_bill(doc_id, txn_date, doc_number="inv-1", **kwargs):
        fields = {"txn_date": day(txn_date), "doc_number": doc_number}
        return make_document(
            "Bill", doc_id, vendor_ref="5", total_amt=money(10), **fields, **kwargs
        )

    bills = [
        make_bill("1", "2025-01-01"),
        make_bill("1", "2025-01-01"),
        make_bill("2", "2025-01-01", "INV 1", doc_seq=1 << 40),
        make_bill("3", "2025-01-31"),
        make_bill("4", "2025-03-03"),
        make_bill("5", "2025-03-03", "corrected", updated="2025-03-04T00:00:00Z"),
        make_bill("5", "2025-03-03", updated="unreadable"),
        make_bill("6", "2025-03-03", "None"),
        make_bill("7", "2025-03-03", "none"),
    ]
    duplicates_df = quality.duplicate_bills(
        spark, landing(tmp_path, txn_documents=bills)
    )
    assert collect_sorted_rows(
        duplicates_df, "doc_id", "earlier_doc_id", "days_apart"
    ) == [("2", "1", 0), ("3", "2", 30)]


def test_documents_reconcile_with_their_control_account_only(spark, tmp_path):
    documents = [
        make_document("Purchase", "1", line(10), bank_account_ref="bank"),
        make_document("Bill", "2", line(10), ap_account_ref="ap"),
        make_document("Bill", "3", line(10)),
    ]
    postings = [
        make_posting("2025-06-01", "Tbank", "-10.01", ledger="GL", txn_id="T1"),
        make_posting("2025-06-01", "Tfeed", 10, ledger="GL", txn_id="T1"),
        make_posting("2025-06-01", "Tap", None, ledger="GL", txn_id="T2"),
        make_posting("2025-06-01", "Tap", 10, ledger="GL", txn_id="T3"),
    ]
    source = landing(tmp_path, txn_documents=documents, ledger_postings=postings)
    assert collect_sorted_rows(
        quality.document_ledger_reconciliation(spark, source),
        "txn_id",
        "postings",
        "status",
    ) == [
        ("T1", 1, "matched"),
        ("T2", 1, "differs"),
        ("T3", 0, "not_posted"),
    ]


def test_transitively_linked_payments_form_one_settlement_group_per_tenant(
    spark, tmp_path
):
    linked_bills = [
        make_document(
            "Bill",
            str(n),
            total_amt=money(1),
            linked_txn=make_payment_links(f"p{n}", f"p{n + 1}"),
        )
        for n in range(30)
    ]
    unrelated_documents = [
        make_document(
            "Invoice",
            "other tenant",
            tenant="U",
            linked_txn=make_payment_links("p1", "p1"),
        ),
        make_document(
            "Bill",
            "only ordered",
            linked_txn=make_payment_links("p1", txn_type="PurchaseOrder"),
        ),
    ]
    source = landing(tmp_path, txn_documents=linked_bills + unrelated_documents)
    groups_df = analysis.settlement_groups(spark, source)
    assert collect_sorted_rows(
        groups_df.select("group_docs", "group_payments", "group_total").distinct()
    ) == [
        (1, 0, 0),
        (1, 1, 0),
        (30, 31, 30),
    ]
    assert_matches_sql(groups_df, "settlement_groups", source)


def test_items_in_cycle_or_with_unknown_parent_are_roots(spark, tmp_path):
    items = [
        item("a", "b"),
        item("b", "a"),
        item("c", "a"),
        item("d", "c"),
        item("e", "gone"),
        item("f", "f"),
    ]
    documents = [
        make_document("Invoice", "1", line(999, sales_item={"item_ref": "d"})),
        make_document("Invoice", "1", line(10, sales_item={"item_ref": "d"})),
        make_document("CreditMemo", "2", line(3, sales_item={"item_ref": "c"})),
    ]
    source = landing(
        tmp_path,
        txn_documents=documents,
        entity_pages=[page("Item", "2026-03-01", items)],
    )
    rollup_df = analysis.item_sales_rollup(spark, source)
    assert collect_sorted_rows(rollup_df.drop("tenant")) == [
        ("Ta", "Ta", 0, 3, 0, 7),
        ("Tb", "Tb", 0, 1, 0, 0),
        ("Tc", "Ta", 1, 2, -3, 7),
        ("Td", "Ta", 2, 1, 10, 10),
        ("Te", "Te", 0, 1, 0, 0),
        ("Tf", "Tf", 0, 1, 0, 0),
    ]
    assert_matches_sql(rollup_df, "item_sales_rollup", source)


def test_payment_delay_uses_latest_posted_payment(spark, tmp_path):
    def make_bill(doc_id, total, *payment_ids):
        fields = {
            "vendor_ref": "5",
            "due_date": day("2025-06-15"),
            "total_amt": money(total),
        }
        return make_document(
            "Bill", doc_id, linked_txn=make_payment_links(*payment_ids), **fields
        )

    posted_payments = [
        ("Tearly", "2025-06-11"),
        ("Tearly", "2025-06-11"),
        ("Tlate", "2025-07-01"),
    ]
    source = landing(
        tmp_path,
        txn_documents=[
            make_bill("1", 300, "early"),
            make_bill("2", 100, "early", "late", "late"),
            make_bill("3", 9, "unposted"),
        ],
        ledger_postings=[
            make_posting(
                txn_date, "Tbank", 1, ledger="GL", txn_type="Payment", txn_id=txn_id
            )
            for txn_id, txn_date in posted_payments
        ],
    )
    assert collect_sorted_rows(analysis.payment_delays(spark, source)) == [
        ("T", "Bill", "T5", 2, 1, 400, 20.0, 15.0, 30)
    ]


def test_references_without_record_in_same_tenant_are_dangling(spark, tmp_path):
    documents = [
        make_document("Invoice", "1", line(1, sales_item={"item_ref": "corrected"})),
        make_document(
            "Invoice",
            "1",
            *[line(1, sales_item={"item_ref": ref}) for ref in "122"],
            customer_ref="1",
        ),
        make_document("Bill", "2", doc_lines=None, vendor_ref="7"),
    ]
    pages = [
        page("Item", "2026-01-01", [item("1")]),
        page("Item", "2026-01-01", [item("2")], tenant="U"),
    ]
    dangling_df = quality.dangling_references(
        spark, landing(tmp_path, txn_documents=documents, entity_pages=pages)
    )
    assert collect_sorted_rows(dangling_df, "entity", "record_id", "uses") == [
        ("Customer", "1", 1),
        ("Item", "2", 2),
        ("Vendor", "7", 1),
    ]


def test_dangling_reference_check_covers_all_party_and_department_fields(
    spark, tmp_path
):
    journal_detail = {"party_ref": "2", "party_type": "EMPLOYEE", "department_ref": "3"}
    deposit_lines = [
        line(1, deposit={"party_ref": "5", "party_type": party_type})
        for party_type in ("customer", "Employee", None)
    ]
    documents = [
        make_document(
            "Purchase",
            "1",
            line(1, account_expense={"customer_ref": "4"}),
            party_ref="1",
            party_type="vendor",
        ),
        make_document("JournalEntry", "2", line(1, journal=journal_detail)),
        make_document("Deposit", "3", *deposit_lines),
    ]
    source = landing(
        tmp_path,
        txn_documents=documents,
        entity_pages=[page("Employee", "2026-01-01", [{"Id": "5"}])],
    )
    assert collect_sorted_rows(
        quality.dangling_references(spark, source), "entity", "record_id"
    ) == [
        ("Customer", "4"),
        ("Customer", "5"),
        ("Department", "3"),
        ("Employee", "2"),
        ("Untyped party", "5"),
        ("Vendor", "1"),
    ]


def test_edits_outside_light_load_window_are_counted_as_missed(spark, tmp_path):
    edits = [
        ("2024-09-30", "2024-12-31T15:59:59-08:00"),
        ("2024-09-30", "2024-12-31T16:00:00-08:00"),
        ("2024-10-01", "2025-12-31T12:00:00Z"),
        ("2024-10-01", "2026-01-01T12:00:00Z"),
        ("2024-10-01", "unreadable"),
    ]
    documents = [
        make_document("Bill", str(n), txn_date=day(txn_date), updated=updated_at)
        for n, (txn_date, updated_at) in enumerate(edits)
    ]
    source = landing(
        tmp_path,
        txn_documents=documents,
        business_rules=[rule("country", "any", "", "USA", tenant="T")],
    )
    windows_df = quality.refresh_windows(spark, source)
    assert collect_sorted_rows(
        windows_df.filter("doc_count > 0"), "slice_end", "doc_count", "missed_edits"
    ) == [
        (day("2024-09-30"), 2, 1),
        (day("2024-12-31"), 3, 1),
    ]
    assert collect_sorted_rows(windows_df.filter("in_light_load"), "slice_start") == [
        (day("2025-10-01"),),
        (day("2026-01-01"),),
    ]
