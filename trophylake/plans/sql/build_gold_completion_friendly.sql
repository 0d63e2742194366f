SELECT appid, game_name, avg_completion_percent, total_achievements AS achievement_count, player_count
FROM ($build_gold_game_summary)
ORDER BY avg_completion_percent DESC NULLS LAST
