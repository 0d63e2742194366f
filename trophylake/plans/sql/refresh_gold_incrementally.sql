SELECT appid, game_name, count(DISTINCT achievement_name) AS total_achievements,
       avg(percentage) AS avg_completion_percent, min(percentage) AS hardest_achievement_percent,
       max(percentage) AS easiest_achievement_percent,
       max(CASE WHEN pulled_at < TIMESTAMPTZ '2025-02-03 00:00:00+00' THEN 1
                WHEN pulled_at < TIMESTAMPTZ '2025-02-24 00:00:00+00' THEN 2 ELSE 3 END) AS last_load
FROM ($silver)
GROUP BY appid, game_name
