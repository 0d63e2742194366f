SELECT appid, list_index, achievement_name, percentage, player_count
FROM ($list_elements) JOIN (SELECT appid, player_count FROM ($latest_readings)) USING (appid)
WHERE player_count > 1 AND call_id IN (SELECT call_id FROM ($latest_lists) WHERE len(elements) >= 10)
