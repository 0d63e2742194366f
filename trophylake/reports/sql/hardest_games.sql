WITH games AS (
    SELECT appid, count(*) AS achievements, count(*) FILTER (percentage > 0 AND percentage < 1) AS ultra_rare,
           min(percentage) FILTER (percentage > 0) AS hardest_percent
    FROM ($current_lists)
    GROUP BY appid
)
SELECT *, row_number() OVER (ORDER BY ultra_rare DESC, hardest_percent, appid) AS rank_no
FROM games
WHERE achievements >= 10 AND hardest_percent IS NOT NULL
