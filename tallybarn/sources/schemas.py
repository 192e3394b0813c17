"""Explicit schemas for the landed tables. Avoiding schema inference preserves leading zeros in ids."""

from __future__ import annotations

from tallybarn.functions.dates import FISCAL_MONTHS

DOCUMENT_LINE_TYPE = """struct<
    id: string, detail_type: string, description: string, amount: decimal(18,2),
    sales_item: struct<item_ref: string, class_ref: string, unit_price: decimal(18,4), qty: decimal(18,4)>,
    account_expense: struct<account_ref: string, class_ref: string, customer_ref: string>,
    item_expense: struct<item_ref: string, unit_price: decimal(18,4), qty: decimal(18,4)>,
    journal: struct<posting_type: string, account_ref: string, party_ref: string, party_type: string,
                    department_ref: string, class_ref: string>,
    deposit: struct<account_ref: string, party_ref: string, party_type: string, payment_method_ref: string>
>"""

BUDGET_MONTHS = tuple(month.lower() for month in FISCAL_MONTHS)
_BUDGET_MONTH_FIELDS = ", ".join(f"{month} decimal(18,2)" for month in BUDGET_MONTHS)

TABLE_SCHEMAS = {
    "ledger_postings": """
        row_id bigint, ledger string, tenant string, country string, txn_date date, txn_type string,
        txn_id string, doc_number string, is_adjust string, party_name string, party_id string,
        location_name string, farm_id string, class_name string, class_id string, memo string,
        split_acc string, split_acc_id string, acc_id string, acc_num string, acc_name string,
        amount decimal(18,2), balance decimal(18,2), fx_rate decimal(12,6)""",
    "txn_documents": f"""
        doc_seq bigint, tenant string, entity string, doc_id string, doc_number string, txn_date date,
        due_date date, currency_ref string, department_ref string, class_ref string, customer_ref string,
        vendor_ref string, sales_term_ref string, ap_account_ref string, bank_account_ref string,
        party_ref string, party_type string, payment_type string, private_note string,
        customer_memo string, credit boolean, adjustment boolean, total_amt decimal(18,2),
        balance decimal(18,2), meta_data struct<create_time: string, last_updated_time: string>,
        linked_txn array<struct<txn_id: string, txn_type: string>>, doc_lines array<{DOCUMENT_LINE_TYPE}>""",
    "report_files": "file_id bigint, tenant string, report string, report_date date, body string",
    "entity_pages": "page_id bigint, tenant string, entity string, pulled_on date, body string",
    "timesheet_pulls": """
        timesheet_id string, tenant string, pulled_on date, page_id bigint, user_id string,
        jobcode_id string, work_date date, start_time string, end_time string, duration bigint, tz string,
        entry_state string, entry_type string, on_the_clock boolean, notes string, last_modified string,
        created_by_user_id string""",
    "load_exports": "file_name string, landed_at timestamp, body string",
    "budget_rows": f"""
        file_name string, sheet_pillar string, currency string, location_name string,
        sheet_category string, account_label string, {_BUDGET_MONTH_FIELDS},
        acc_num string, fiscal_year int, month_name string, amount_cad decimal(18,2)""",
    "vendor_edits": """
        edit_id bigint, tenant string, vendor_ref string, edited_at timestamp, vendor_name string,
        address_line string, city string, phone string""",
    "unlinked_payments": """
        row_id bigint, tenant string, txn_date date, acc_id string, party_id string, memo string,
        amount decimal(18,2)""",
    "setup_lists": """
        record_no bigint, tenant string, entity string, list_id string, short_name string,
        full_name string, parent_ref string, is_sub boolean, active boolean, acct_num string,
        classification string, account_type string, account_sub_type string, currency_ref string,
        due_days int, create_time string, last_updated_time string""",
    "account_tree": "row_no bigint, child_name string, parent_name string",
    "business_rules": """
        rule_no bigint, rule_set string, tenant string, from_year int, match_kind string,
        match_text string, set_field string, outcome string""",
    "fx_quotes": "pair string, provider string, provider_rank int, quoted_at timestamp, rate decimal(12,6)",
    "input_sheets": "sheet string, line_no int, cells array<string>",
}
