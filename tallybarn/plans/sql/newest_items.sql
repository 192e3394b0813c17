-- Each item's newest record.
-- uses: dim_item
SELECT * FROM dim_item
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant, item_id ORDER BY pulled_on DESC, page_id DESC, record_pos DESC) = 1
