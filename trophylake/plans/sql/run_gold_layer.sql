SELECT 'app_achievement_summary' AS table_name, count(*) AS row_count, count(DISTINCT appid) AS games
FROM ($build_gold_game_summary)
UNION ALL
SELECT 'hardest_achievements', count(*), count(DISTINCT appid) FROM ($build_gold_hardest_achievements)
UNION ALL
SELECT 'completion_friendly_games', count(*), count(DISTINCT appid) FROM ($build_gold_completion_friendly)
