-- The profit-and-loss ledger that the landed reports give.
-- uses: report_postings
SELECT file_id, leaf_no, tenant, country, txn_date, v[2] AS txn_type, id[2] AS txn_id,
    tenant || '-' || v[3] AS doc_number, v[4] AS party_name, id[4] AS party_id,
    v[5] AS location_name, id[5] AS farm_id, v[6] AS class_name, id[6] AS class_id,
    v[7] AS memo, v[8] AS split_acc, id[8] AS split_acc_id,
    acc_id, acc_num, acc_name, amount, balance, amount_adj, amount_cad, fx_rate
FROM report_postings WHERE report = 'PL'
