WITH asked AS (SELECT DISTINCT call_id, appid, fetched_at FROM achievement_responses),
known AS (
    SELECT appid, fetched_at AS counted_at, arg_max(player_count, call_id) AS player_count
    FROM ($readings)
    GROUP BY ALL
)
SELECT call_id, asked.appid, fetched_at, player_count, counted_at,
       (epoch_us(fetched_at) - epoch_us(counted_at)) // 1000000 AS age_seconds
FROM asked ASOF LEFT JOIN known ON asked.appid = known.appid AND fetched_at >= counted_at
