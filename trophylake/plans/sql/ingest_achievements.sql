SELECT appid, name AS game_name, achievement_name, percentage, player_count
FROM bronze_player_counts JOIN ($list_elements) USING (appid)
WHERE call_id IN (SELECT call_id FROM ($latest_achievement_answers))
