-- The curated ledger with the legs that separate mixed cattle sites.
-- uses: labelled_ledger, herd_shares
WITH postings AS (
    SELECT g.*, base_name, cc_share, hd_share,
        [amount, amount_adj, amount_cad, amount_display]::DECIMAL(24, 8)[] AS whole,
        list_transform(whole, lambda x: -x) AS negated,
        list_transform(whole, lambda x: round(x * cc_share, 8)::DECIMAL(24, 8)) AS cow_calf,
        list_transform(whole, lambda x: (x - round(x * cc_share, 8))::DECIMAL(24, 8)) AS feedlot
    FROM labelled_ledger g LEFT JOIN herd_shares ON site = location_name
), by_class AS (
    SELECT * FROM postings WHERE base_name IS NOT NULL AND business IS NOT NULL
), by_share AS (
    SELECT * FROM postings WHERE cc_share IS NOT NULL AND business IS NULL
), legs (row_id, leg, record_type, classification_source, location_name, pillar, lead_in, amounts) AS (
    SELECT row_id, 0, record_type, NULL, location_name, pillar, '', whole FROM postings
    UNION ALL
    SELECT row_id, 1, 'CLASS_DIRECT', 'CLASS_LABEL', base_name || if(business = 'feedlot', ' (HD)', ' (CC)'),
        if(business = 'feedlot', 'Cattle-Feedlot', 'Cattle-CowCalf'),
        '''' || business || ''' Class Redirect - ', whole
    FROM by_class
    UNION ALL
    SELECT row_id, 2, 'CLASS_OFFSET', 'CLASS_LABEL', location_name, pillar, 'Offset-', negated FROM by_class
    UNION ALL
    SELECT row_id, 1, 'SYNTHETIC_SPLIT', 'CATTLE_INVENTORY', base_name || ' (CC)', 'Cattle-CowCalf',
        'Split ' || round(cc_share * 100, 2)::DOUBLE || '%-', cow_calf
    FROM by_share
    UNION ALL
    SELECT row_id, 2, 'SYNTHETIC_SPLIT', 'CATTLE_INVENTORY', base_name || ' (HD)', 'Cattle-Feedlot',
        'Split ' || round(hd_share * 100, 2)::DOUBLE || '%-', feedlot
    FROM by_share
    UNION ALL
    SELECT row_id, 3, 'SYNTHETIC_OFFSET', 'CATTLE_INVENTORY', location_name, pillar, 'Offset-', negated
    FROM by_share
)
SELECT row_id, leg, l.record_type, classification_source, tenant, txn_date, fiscal_year, month_name,
    l.location_name, l.pillar, acc_id, lead_in || memo AS memo, amounts[1] AS amount,
    amounts[2] AS amount_adj, amounts[3] AS amount_cad, amounts[4] AS amount_display
FROM legs l JOIN postings USING (row_id)
