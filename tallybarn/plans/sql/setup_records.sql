-- The setup lists with their audit times as UTC dates.
SELECT *,
    timezone('UTC', TRY_CAST(create_time AS TIMESTAMPTZ))::DATE AS create_date,
    timezone('UTC', TRY_CAST(last_updated_time AS TIMESTAMPTZ))::DATE AS last_update_date
FROM setup_lists
