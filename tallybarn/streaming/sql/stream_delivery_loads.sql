-- The loads of every export that has landed.
-- uses: delivery_loads_ingest
SELECT * EXCLUDE (snapshot_month) FROM delivery_loads_ingest
