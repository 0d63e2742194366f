$build_gold_game_summary
