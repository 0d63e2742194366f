SELECT row_number() OVER (
           ORDER BY percentage, appid, game_name NULLS FIRST, achievement_name NULLS FIRST, player_count
       )::INTEGER AS rank_no, *
FROM ($build_gold_hardest_achievements)
QUALIFY rank_no <= 100
