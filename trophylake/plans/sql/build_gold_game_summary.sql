SELECT appid, game_name, count(DISTINCT achievement_name) AS total_achievements,
       avg(percentage) AS avg_completion_percent, min(percentage) AS hardest_achievement_percent,
       max(percentage) AS easiest_achievement_percent, max(player_count) AS player_count
FROM ($silver)
GROUP BY appid, game_name
