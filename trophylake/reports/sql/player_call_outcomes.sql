SELECT call_id, appid, outcome, parsed_count, coalesce(parsed_count, 0) AS player_count FROM ($player_answers)
