SELECT *, min(pulled_at) OVER pair AS first_pulled_at, count(*) OVER pair AS source_rows
FROM bronze_achievements
WHERE appid IS NOT NULL AND achievement_name IS NOT NULL
WINDOW pair AS (PARTITION BY appid, achievement_name)
QUALIFY row_number() OVER (
    pair ORDER BY pulled_at DESC, percentage DESC NULLS LAST, player_count DESC NULLS LAST, game_name DESC NULLS LAST
) = 1
