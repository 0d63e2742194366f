WITH pulls AS (
    SELECT 'bronze_catalog' AS table_name, appid, pulled_at FROM bronze_catalog
    UNION ALL SELECT 'bronze_player_counts', appid, pulled_at FROM bronze_player_counts
    UNION ALL SELECT 'bronze_achievements', appid, pulled_at FROM bronze_achievements
), judged AS (
    SELECT *, pulled_at < max(pulled_at) OVER (PARTITION BY table_name) - INTERVAL 672 HOURS
              AND (appid IS NULL OR pulled_at < max(pulled_at) OVER (PARTITION BY table_name, appid)) AS moves
    FROM pulls
)
SELECT table_name, appid, count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows,
       min(pulled_at) FILTER (NOT moves) AS oldest_kept_at
FROM judged
GROUP BY table_name, appid
