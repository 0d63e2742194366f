SELECT *, concat_ws(',',
    CASE WHEN appid IS NULL THEN 'null_appid' END,
    CASE WHEN appid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bronze_player_counts AS c WHERE c.appid = a.appid)
         THEN 'unknown_game' END,
    CASE WHEN trim(coalesce(game_name, ''), ' ') = '' THEN 'no_game_name' END,
    CASE WHEN trim(coalesce(achievement_name, ''), ' ') = '' THEN 'no_achievement_name' END,
    CASE WHEN percentage IS NULL THEN 'null_percentage' END,
    CASE WHEN isnan(percentage) OR percentage < 0 OR percentage > 100 THEN 'bad_percentage' END,
    CASE WHEN player_count IS NULL OR player_count < 0 THEN 'bad_player_count' END
) AS reasons
FROM bronze_achievements AS a
WHERE reasons <> ''
