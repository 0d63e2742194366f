WITH developers AS (SELECT appid, lower(trim(developer, ' ')) AS developer FROM ($current_catalog))
SELECT developer, count(*) AS games, sum(length)::BIGINT AS achievements, avg(ease) AS avg_completion_percent,
       min(hardest) AS hardest_percent, first(appid ORDER BY hardest, appid) FILTER (hardest > 0) AS hardest_appid
FROM ($game_difficulty) JOIN developers USING (appid)
WHERE developer <> ''
GROUP BY developer
