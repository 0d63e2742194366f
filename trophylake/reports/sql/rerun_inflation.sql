WITH used AS (
    SELECT *, CASE WHEN achievement_name IS NOT NULL AND percentage BETWEEN 0 AND 100 THEN percentage END AS valid
    FROM ($silver)
), names AS (
    SELECT appid, avg(valid) AS own_mean FROM used GROUP BY appid, achievement_name
)
SELECT appid, count(*) AS silver_rows, count(DISTINCT pulled_at) AS pulls,
       count(DISTINCT achievement_name) AS achievements, achievements < 10 AS below_minimum, avg(valid) AS avg_by_row,
       (SELECT avg(own_mean) FROM names WHERE names.appid = used.appid) AS avg_by_achievement
FROM used
GROUP BY appid
