-- Each game's latest stored player count.
SELECT appid, player_count, pulled_at FROM bronze_player_counts
WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY pulled_at DESC, player_count DESC NULLS LAST) = 1
