WITH latest AS (
    SELECT * FROM ($player_answers)
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, call_id DESC) = 1
)
SELECT appid, name, coalesce(parsed_count, 0) AS player_count
FROM bronze_catalog LEFT JOIN latest USING (appid)
WHERE appid IS NOT NULL AND name IS NOT NULL
