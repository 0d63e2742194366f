WITH names AS (
    SELECT appid, pulled_at AS seen_at, achievement_name FROM bronze_achievements WHERE achievement_name IS NOT NULL
), steps AS (
    SELECT *, lag(pulled_at) OVER (PARTITION BY appid ORDER BY pulled_at) AS previous_pulled_at
    FROM (SELECT DISTINCT appid, pulled_at FROM bronze_achievements)
    QUALIFY previous_pulled_at IS NOT NULL
), earlier AS (
    SELECT steps.appid, pulled_at, achievement_name, previous_pulled_at
    FROM steps JOIN names ON names.appid = steps.appid AND seen_at = previous_pulled_at
), later AS (
    SELECT steps.appid, pulled_at, achievement_name, previous_pulled_at
    FROM steps JOIN names ON names.appid = steps.appid AND seen_at = pulled_at
)
SELECT *, 'added' AS change_type FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
