WITH games AS (SELECT DISTINCT appid FROM bronze_catalog WHERE appid IS NOT NULL AND name IS NOT NULL),
needed AS (SELECT unnest(['players', 'achievements']) AS endpoint, appid FROM games),
calls AS (
    SELECT *, http_status < 400 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS answered
    FROM ($all_calls)
)
SELECT endpoint, appid, count(call_id) AS attempts, max(fetched_at) AS last_attempt_at,
       last(http_status ORDER BY fetched_at, call_id) AS last_status
FROM needed LEFT JOIN calls USING (endpoint, appid)
GROUP BY endpoint, appid
HAVING count(*) FILTER (answered) = 0
