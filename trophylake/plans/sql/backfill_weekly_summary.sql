WITH dated AS (SELECT *, date_trunc('week', timezone('UTC', pulled_at))::DATE AS week FROM bronze_achievements),
by_then AS (
    SELECT * FROM (SELECT DISTINCT week AS week_start FROM dated) JOIN dated ON week <= week_start
    WHERE appid IS NOT NULL AND player_count > 1
    QUALIFY count(*) OVER (PARTITION BY week_start, appid) >= 10
)
SELECT week_start, appid, game_name, count(DISTINCT achievement_name) AS total_achievements,
       avg(percentage) AS avg_completion_percent, min(percentage) AS hardest_achievement_percent,
       max(percentage) AS easiest_achievement_percent
FROM by_then
GROUP BY week_start, appid, game_name
