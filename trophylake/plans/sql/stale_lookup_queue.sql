WITH calls AS ($all_calls),
lookups AS (
    SELECT endpoint, appid, max(fetched_at) AS answered_at,
           (epoch_us((SELECT max(fetched_at) FROM calls)) - epoch_us(answered_at)) // 3600000000 AS age_hours
    FROM calls
    WHERE http_status < 400 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
    GROUP BY endpoint, appid
), bands AS (
    SELECT appid, max(list_max([low FOR low IN [2, 10, 100, 1000, 10000] IF low <= player_count])) AS band_low
    FROM bronze_player_counts
    GROUP BY appid
), weighed AS (
    SELECT lookups.*, age_hours * coalesce(band_low, 1) AS urgency FROM lookups LEFT JOIN bands USING (appid)
)
SELECT row_number() OVER (ORDER BY urgency DESC, appid, endpoint) AS call_no, *
FROM weighed
QUALIFY call_no <= 100000
