"""Tests for the account hierarchy, master data, and dimension snapshots and history."""

from dataclasses import replace

from tallybarn.plans import accounting, analysis, quality
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    make_account,
    assert_matches_sql,
    day,
    make_document,
    write_landed_file,
    landing,
    line,
    page,
    collect_sorted_rows,
    rule,
    make_account_hierarchy,
)


def test_accounts_inherit_levels_from_nearest_preceding_parent(spark, tmp_path):
    hierarchy = make_account_hierarchy(
        ("Income Statement", "Account"),
        ("Revenue", "Income Statement"),
        ("Crops", "Revenue"),
        ("T 400000 Listed twice", "Crops"),
        ("T 400001 Too high", "Revenue"),
        ("Costs", "Income Statement"),
        ("Crops", "Costs"),
        ("Seed: bought", "Crops"),
        ("T 400000 Listed again", "Seed: bought"),
        ("T 500000 Parent", "Crops"),
        ("T 500001 Nested", "T 500000 Parent"),
        ("Only for T", "Crops"),
        ("T 500002 ", "Only for T"),
        ("Crops", "Crops"),
        ("T 500003 Below its namesake", "Crops"),
        ("Old DNU", "Costs"),
        ("T 600000 Retired", "Old DNU"),
        ("X 700000 Unknown tenant", "Crops"),
        ("T 70000 Five digits", "Crops"),
        ("Lost", "Later"),
        ("Later", "Costs"),
        ("T 800000 Below a lost row", "Lost"),
        (None, None),
    )
    source = landing(
        tmp_path,
        account_tree=hierarchy,
        business_rules=[rule("country", "any", "", "USA", tenant="T")],
    )
    output = Warehouse(spark, str(tmp_path / "out"))
    classes_df = accounting.account_classes(spark, source, output.root)
    assert collect_sorted_rows(
        classes_df, "acc_num", "acc_name", "profit_type", "subcategory"
    ) == [
        ("T400000", "Listed again", "Costs", "Seed: bought"),
        ("T500000", "Parent", "Costs", None),
        ("T500001", "Nested", "Costs", None),
        ("T500002", "", "Costs", None),
        ("T500003", "Below its namesake", "Costs", "Crops"),
    ]
    assert collect_sorted_rows(
        output.read("findings/unknown_parents"), "child_name"
    ) == [("Lost",)]
    assert_matches_sql(classes_df, "account_classes", source)


def test_rerun_overwrites_only_current_month_snapshot(spark, tmp_path):
    output = Warehouse(spark, str(tmp_path / "out"))
    for as_of, name in [
        ("2026-02-10", "February"),
        ("2026-03-10", "March"),
        ("2026-03-11", "March again"),
    ]:
        source = landing(
            tmp_path / as_of,
            setup_lists=[make_account("1", "nan", "Bank", short_name=name)],
        )
        current_df = accounting.dim_account(
            spark, source, output.root, replace(DEFAULT_SETTINGS, as_of=day(as_of))
        )
    assert collect_sorted_rows(
        current_df, "acc_id", "acc_num", "acc_name", "display_name"
    ) == [("T1", None, "March again", None)]
    assert collect_sorted_rows(
        output.read("dim_account_snapshots"), "snapshot_month", "acc_name"
    ) == [
        (day("2026-02-01"), "February"),
        (day("2026-03-01"), "March again"),
    ]


def test_dim_vendor_builds_snapshots_and_deduplicated_current_table(spark, tmp_path):
    # The last three bodies are synthetic and deliberately corrupt.
    pages = [
        page("Vendor", "2026-02-01", [{"Id": "1", "DisplayName": "Gone"}]),
        page(
            "Vendor",
            "2026-03-01",
            [
                {"Id": "2", "DisplayName": "Mill", "Balance": "much"},
                {"DisplayName": ""},
            ],
        ),
        page(
            "Vendor",
            "2026-03-01",
            [{"Id": 2, "DisplayName": " Mill Ltd", "Balance": 1.5}],
        ),
        page("Vendor", "2026-03-01", '[{"Id": "3"}, {"Id"'),
        page("Vendor", "2026-03-01", {"Id": "4"}),
        page("Vendor", "2026-03-01", ""),
    ]
    source = landing(tmp_path, entity_pages=pages)
    output = Warehouse(spark, str(tmp_path / "out"))
    vendors_df = accounting.dim_vendor(spark, source, output.root)
    assert collect_sorted_rows(
        vendors_df, "vendor_id", "vendor_name", "balance", "record_pos"
    ) == [
        (None, None, None, 2),
        ("T1", "Gone", None, 1),
        ("T2", " Mill Ltd", 1.5, 1),
        ("T2", "Mill", None, 1),
    ]
    assert collect_sorted_rows(
        output.read("dim_vendor"), "vendor_id", "vendor_name"
    ) == [("T2", " Mill Ltd")]
    assert output.read("findings/dim_vendor_unreadable").count() == 3
    assert_matches_sql(vendors_df, "dim_vendor", source)


def test_incremental_history_matches_full_rebuild(spark, tmp_path):
    pulls = {
        "2026-01-01": {"1": "Oats", "2": "Rye", "3": None},
        "2026-02-01": {"1": "Oats", "2": "Rye", "3": None},
        "2026-03-01": {"1": "Rolled oats", "3": None},
        "2026-04-01": {"1": "Oats", "2": "Rye", "3": None},
        "2026-05-01": {},
        "2026-06-01": {"3": None},
    }
    source = str(tmp_path)
    output = str(tmp_path / "out")
    for pulled_on, names in pulls.items():
        records = [{"Id": item_id, "Name": name} for item_id, name in names.items()]
        write_landed_file(tmp_path, "entity_pages", [page("Item", pulled_on, records)])
        history_df = accounting.dimension_history(spark, source, output)
        assert_matches_sql(history_df, "dimension_history", source)
    assert collect_sorted_rows(
        history_df.filter("member_id = 'T1'"),
        "version_no",
        "valid_from",
        "valid_to",
        "member_name",
    ) == [
        (1, day("2026-01-01"), day("2026-03-01"), "Oats"),
        (2, day("2026-03-01"), day("2026-04-01"), "Rolled oats"),
        (3, day("2026-04-01"), day("2026-05-01"), "Oats"),
    ]
    assert collect_sorted_rows(
        accounting.dimension_history(spark, source, output)
    ) == collect_sorted_rows(history_df)
    assert collect_sorted_rows(
        accounting.dimension_history(spark, source)
    ) == collect_sorted_rows(history_df)


def test_history_merges_late_arriving_pages_and_pulls(spark, tmp_path):
    def merge_and_get_history(*pages):
        write_landed_file(
            tmp_path,
            "entity_pages",
            [
                page("Vendor", pulled_on, [{"Id": vendor_id} for vendor_id in ids])
                for pulled_on, ids in pages
            ],
        )
        history_df = accounting.dimension_history(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_matches_sql(history_df, "dimension_history", tmp_path)
        return collect_sorted_rows(
            history_df.selectExpr("member_id", "month(valid_from)", "month(valid_to)")
        )

    assert merge_and_get_history(("2026-01-01", "12"), ("2026-03-01", "1")) == [
        ("T1", 1, None),
        ("T2", 1, 3),
    ]
    assert merge_and_get_history(("2026-03-01", "23")) == [
        ("T1", 1, None),
        ("T2", 1, None),
        ("T3", 3, None),
    ]
    assert merge_and_get_history(("2026-02-01", "23")) == [
        ("T1", 1, 2),
        ("T1", 3, None),
        ("T2", 1, None),
        ("T3", 2, None),
    ]


def test_load_audit_and_fanout_check_detect_duplicates_and_missing_data(
    spark, tmp_path
):
    dual_ref_line = line(
        1, sales_item={"item_ref": "1"}, item_expense={"item_ref": "1"}
    )
    source = landing(
        tmp_path,
        entity_pages=[
            page("Item", "2026-03-01", [{"Id": "1"}] * 3 + [{"Id": "2"}] * 2),
            # Synthetic page, deliberately truncated.
            page("Vendor", "2026-03-01", "["),
        ],
        txn_documents=[
            make_document(
                "Invoice", "1", dual_ref_line, line(1, item_expense={"item_ref": "1"})
            )
        ],
        business_rules=[rule("country", "any", "", "USA", tenant="T")],
    )
    audit_df = quality.load_audit(spark, source)
    assert audit_df.count() == 20
    assert collect_sorted_rows(audit_df.filter("landed > 0").drop("tenant")) == [
        ("Invoice", 1, 0, 1, False),
        ("Item", 1, 0, 5, False),
        ("Vendor", 1, 1, 0, True),
    ]
    assert collect_sorted_rows(
        quality.check_join_fanout(spark, source), "record_id", "fact_rows", "extra_rows"
    ) == [("1", 2, 4)]


def test_vendor_edits_are_classified_as_typos_placeholders_or_changes(spark, tmp_path):
    # The company names and phone numbers are fictional.
    vendor = {
        "Id": "1",
        "DisplayName": "Vexé Mills Ltd.",
        "PrimaryPhone": {"FreeFormNumber": "(904) 555-0131"},
    }
    vendor["BillAddr"] = {"Line1": "68 Oat Road", "City": "Corübolt"}
    other_vendors = [
        {"Id": vendor_id, "DisplayName": vendor_id * 3} for vendor_id in "abcde"
    ]
    edits = [
        {
            "vendor_ref": "1",
            "vendor_name": " VEXE  MILLS",
            "address_line": "68 Oat Rd",
            "phone": "+1 904.555.0131",
        },
        {
            "vendor_ref": "1",
            "vendor_name": "Vexé Mlils",
            "city": "corubolt",
            "phone": "n/a",
        },
        {
            "vendor_ref": "1",
            "vendor_name": "Other Name",
            "address_line": "86 Oat Road",
            "phone": "904-555-0113",
        },
        {"vendor_ref": "9", "city": "Zelorix"},
        *[{"vendor_ref": vendor_id, "phone": "000-555-0100"} for vendor_id in "abcde"],
    ]
    edit_rows = [
        edit | {"edit_id": edit_id, "tenant": "T"} for edit_id, edit in enumerate(edits)
    ]
    source = landing(
        tmp_path,
        entity_pages=[page("Vendor", "2026-03-01", [vendor, *other_vendors])],
        vendor_edits=edit_rows,
    )
    assert collect_sorted_rows(
        analysis.vendor_edit_review(spark, source).drop(
            "tenant", "vendor_id", "edited_at"
        )
    ) == [
        (0, True, "same", "same", "blank", "same", False),
        (1, True, "slip", "blank", "same", "blank", False),
        (2, True, "changed", "changed", "blank", "changed", True),
        (3, False, "blank", "blank", "added", "blank", True),
        *[
            (edit_id, True, "blank", "blank", "blank", "placeholder", False)
            for edit_id in range(4, 9)
        ],
    ]


def test_vendor_edit_review_compares_full_address(spark, tmp_path):
    # The addresses and their misspellings are fictional.
    cases = [
        ("68 Oat Road", "68 Harbour Street", "changed"),
        ("68 Oat Road", "PO Box 99", "changed"),
        ("68 Oat Road", "Oat Road", "changed"),
        ("68a Oat Road", "68b Oat Road", "changed"),
        ("PO Box 12", "PO Box 99", "changed"),
        ("PO Box 12", "68 Oat Road", "changed"),
        ("68 Oat Road, unit 4", "68 Oat Road, unit 5", "changed"),
        ("68 Oat Road", "68 Oat Road, unit 4", "added"),
        (None, "PO Box 99", "added"),
        ("68 Oat Road", "68 Ota Rd", "slip"),
        ("68 Ébène Road", " 68 EBENE RD.", "same"),
        ("68 Oat Road, unit 4", "68 Oat Road", "same"),
        ("PO Box 12", "P.O. Box 12", "same"),
        ("68 Oat Road", " ", "blank"),
    ]
    vendors = [
        {"Id": str(n), "DisplayName": "Mill", "BillAddr": {"Line1": case[0]}}
        for n, case in enumerate(cases)
    ]
    edits = [
        {"edit_id": n, "tenant": "T", "vendor_ref": str(n), "address_line": case[1]}
        for n, case in enumerate(cases)
    ]
    source = landing(
        tmp_path,
        entity_pages=[page("Vendor", "2026-03-01", vendors)],
        vendor_edits=edits,
    )
    assert collect_sorted_rows(
        analysis.vendor_edit_review(spark, source),
        "edit_id",
        "house_change",
        "needs_review",
    ) == [
        (n, change_type, change_type == "changed")
        for n, (_, _, change_type) in enumerate(cases)
    ]
