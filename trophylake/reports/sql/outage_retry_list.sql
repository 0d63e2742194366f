WITH lost AS (SELECT * FROM ($down_runs) QUALIFY count(*) OVER (PARTITION BY endpoint, caller_id, run) >= 3),
served AS (
    SELECT endpoint, appid, max(fetched_at) AS last_served_at FROM ($all_calls)
    WHERE http_status < 400 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    GROUP BY ALL
)
SELECT endpoint, appid, count(*) AS lost_calls, max(fetched_at) AS last_lost_at, last_served_at,
       (epoch_us((SELECT max(fetched_at) FROM ($all_calls))) - epoch_us(last_served_at)) // 3600000000 AS age_hours
FROM lost LEFT JOIN served USING (endpoint, appid)
GROUP BY endpoint, appid, last_served_at
HAVING last_served_at IS NULL OR last_served_at < last_lost_at
