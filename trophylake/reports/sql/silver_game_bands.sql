-- Each silver game with its popularity band, size and ease.
SELECT appid, list_max([low FOR low IN [2, 10, 100, 1000, 10000] IF low <= popularity]) AS band_low,
       silver_rows, size, ease
FROM (
    SELECT appid, max(player_count) AS popularity, count(*) AS silver_rows, count(DISTINCT achievement_name) AS size,
           avg(percentage) FILTER (percentage BETWEEN 0 AND 100) AS ease
    FROM ($silver)
    GROUP BY appid
)
