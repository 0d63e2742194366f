WITH games AS (SELECT DISTINCT appid FROM bronze_catalog WHERE appid IS NOT NULL AND name IS NOT NULL),
queue AS (
    SELECT appid, row_number() OVER (ORDER BY max(player_count) DESC NULLS LAST, appid) - 1 AS ahead
    FROM games LEFT JOIN bronze_player_counts USING (appid)
    GROUP BY appid
), slots AS (
    SELECT appid, (ahead // 100000 + 1)::INTEGER AS day_no, (ahead % 100000 + 1)::INTEGER AS slot_no FROM queue
)
SELECT 'players' AS endpoint, * FROM slots
UNION ALL
SELECT 'achievements', appid, day_no + max(day_no) OVER (), slot_no FROM slots
