WITH sizes(layer, table_name, row_count, distinct_rows, games) AS (
    SELECT 'bronze', 'catalog', count(*), count(DISTINCT t), count(DISTINCT appid) FROM bronze_catalog t
    UNION ALL
    SELECT 'bronze', 'player_counts', count(*), count(DISTINCT t), count(DISTINCT appid) FROM bronze_player_counts t
    UNION ALL
    SELECT 'bronze', 'achievements', count(*), count(DISTINCT t), count(DISTINCT appid) FROM bronze_achievements t
    UNION ALL
    SELECT 'silver', 'achievements', count(*), count(DISTINCT t), count(DISTINCT appid)
    FROM ($build_silver_achievements) t
    UNION ALL
    SELECT 'gold', 'app_achievement_summary', count(*), count(DISTINCT t), count(DISTINCT appid)
    FROM ($build_gold_game_summary) t
    UNION ALL
    SELECT 'gold', 'hardest_achievements', count(*), count(DISTINCT t), count(DISTINCT appid)
    FROM ($build_gold_hardest_achievements) t
    UNION ALL
    SELECT 'gold', 'completion_friendly_games', count(*), count(DISTINCT t), count(DISTINCT appid)
    FROM ($build_gold_completion_friendly) t
)
SELECT layer, table_name, 'orc' AS file_format, row_count, distinct_rows, games FROM sizes
