WITH target AS ($current_catalog),
source AS (
    WITH bronze_catalog AS (SELECT * EXCLUDE (crawl_id) FROM ($ingest_catalog))
    SELECT * FROM ($current_catalog)
), applied AS (
    SELECT source.*, CASE WHEN target.appid IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM source LEFT JOIN target ON source.appid = target.appid
    WHERE target.appid IS NULL OR source.pulled_at > target.pulled_at
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM target WHERE appid NOT IN (SELECT appid FROM applied)
