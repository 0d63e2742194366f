WITH pairs AS (
    SELECT min_players, unnest([1, 5, 10, 25, 50]) AS min_achievements
    FROM (SELECT unnest([0, 1, 10, 100, 1000]) AS min_players)
), kept AS (
    SELECT * FROM pairs JOIN bronze_achievements ON player_count > min_players
    WHERE appid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY min_players, min_achievements, appid) >= min_achievements
)
SELECT min_players, min_achievements, count(DISTINCT appid) AS games, count(appid) AS row_count,
       avg(percentage) FILTER (percentage BETWEEN 0 AND 100) AS avg_completion_percent
FROM pairs LEFT JOIN kept USING (min_players, min_achievements)
GROUP BY min_players, min_achievements
