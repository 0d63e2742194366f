SELECT appid, game_name, achievement_name, percentage, player_count FROM ($silver)
