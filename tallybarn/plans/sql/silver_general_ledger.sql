-- The general ledger that the landed reports give.
-- uses: report_postings
SELECT file_id, leaf_no, tenant, country, txn_date,
    CASE WHEN v[2] IN ('Bill Payment (Cheque)', 'Bill Payment (Check)') THEN 'BillPaymentCheck'
        ELSE v[2] END AS txn_type,
    id[2] AS txn_id, tenant || '-' || v[3] AS doc_number, v[4] AS is_adjust,
    v[5] AS party_name, id[5] AS party_id, v[6] AS memo, v[7] AS split_acc, id[7] AS split_acc_id,
    acc_id, acc_num, acc_name, amount, balance, amount_adj, amount_cad, fx_rate
FROM report_postings WHERE report = 'GL'
