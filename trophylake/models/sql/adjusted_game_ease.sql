-- Every iteration is a copy of the lists in which each row carries its game's ease.
WITH RECURSIVE fitted AS (
    SELECT 1 AS iteration, appid, achievement_name, percentage, avg(percentage) OVER (PARTITION BY appid) AS ease
    FROM ($current_lists)
    UNION ALL
    SELECT iteration + 1, appid, achievement_name, percentage, avg(percentage - effect) OVER (PARTITION BY appid)
    FROM (
        SELECT *, sum(percentage - ease) OVER same_name / (count(*) OVER same_name + 10) AS effect
        FROM fitted
        WHERE iteration < 10
        WINDOW same_name AS (PARTITION BY achievement_name)
    )
)
SELECT appid, count(*) AS achievements, avg(percentage) AS raw_ease, min(ease) AS adjusted_ease
FROM fitted
WHERE iteration = 10
GROUP BY appid
