-- Delivered grain, each load in its last exported form.
-- uses: delivery_loads_ingest
WITH kept AS (
    SELECT * FROM delivery_loads_ingest
    JOIN (SELECT file_name, min(landed_at) AS landed_at FROM load_exports GROUP BY file_name) USING (file_name)
    WHERE load_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT crop_year, entity_share, crop, unit, count(*) AS loads,
    coalesce(sum(k.amount), 0)::DECIMAL(28, 2) AS amount,
    sum(k.amount::DOUBLE * moisture) FILTER (k.amount > 0)
        / sum(k.amount) FILTER (k.amount > 0 AND moisture IS NOT NULL) AS mean_moisture
FROM kept k GROUP BY crop_year, entity_share, crop, unit
