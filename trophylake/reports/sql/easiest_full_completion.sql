WITH players AS (SELECT appid, max(player_count) AS player_count FROM ($latest_pull_rows) GROUP BY appid),
lists AS (
    SELECT appid, count(*) AS achievements, min(percentage) AS completion_ceiling,
           first(achievement_name ORDER BY percentage, achievement_name) AS blocking_achievement
    FROM ($current_lists)
    GROUP BY appid
)
SELECT *, rank() OVER (ORDER BY completion_ceiling DESC) AS rank_no
FROM players JOIN lists USING (appid)
WHERE achievements >= 10 AND player_count > 1
