-- Whether allocation conserved each mixed site's total.
-- uses: allocated_ledger, herd_shares
SELECT site,
    coalesce(sum(amount_display) FILTER (location_name = site AND record_type = 'ORIGINAL'), 0)::DECIMAL(28, 8)
        AS original_total,
    coalesce(sum(amount_display) FILTER (location_name = base_name || ' (CC)'), 0)::DECIMAL(28, 8) AS cc_total,
    coalesce(sum(amount_display) FILTER (location_name = base_name || ' (HD)'), 0)::DECIMAL(28, 8) AS hd_total,
    coalesce(sum(amount_display) FILTER (location_name = site), 0)::DECIMAL(28, 8) AS source_net,
    abs(cc_total + hd_total - original_total) <= 0.01 AND abs(source_net) <= 0.01 AS passed
FROM herd_shares
LEFT JOIN allocated_ledger ON location_name IN (site, base_name || ' (CC)', base_name || ' (HD)')
GROUP BY site
