WITH observed AS (
    SELECT appid, achievement_name, epoch_us(pulled_at) AS micros, min(percentage) AS lowest
    FROM bronze_achievements
    WHERE appid IS NOT NULL AND achievement_name IS NOT NULL AND percentage BETWEEN 0 AND 100
    GROUP BY ALL
), stepped AS (
    SELECT *, abs(lowest - lag(lowest) OVER (PARTITION BY appid, achievement_name ORDER BY micros)) AS step
    FROM observed
)
SELECT appid, achievement_name, count(*) AS observations, arg_min(lowest, micros) AS first_percent,
       arg_max(lowest, micros) AS last_percent,
       (last_percent - first_percent) / ((max(micros) - min(micros)) / 604800e6) AS change_per_week,
       max(step) AS largest_step
FROM stepped
GROUP BY appid, achievement_name
HAVING count(*) >= 2
