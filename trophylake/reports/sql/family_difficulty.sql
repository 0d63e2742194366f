SELECT family_id, count(*) AS games, sum(length)::BIGINT AS achievements, avg(ease) AS avg_completion_percent,
       min(hardest) AS hardest_percent, first(appid ORDER BY hardest, appid) FILTER (hardest > 0) AS hardest_appid
FROM ($game_families) JOIN ($game_difficulty) USING (appid)
GROUP BY family_id
