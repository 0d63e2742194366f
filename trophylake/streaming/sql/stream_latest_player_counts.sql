SELECT appid, last(player_count ORDER BY fetched_at, call_id) AS player_count, max(fetched_at) AS counted_at,
       max(player_count) AS peak_players, first(fetched_at ORDER BY player_count DESC, fetched_at) AS peak_at,
       count(*) AS readings
FROM ($readings)
GROUP BY appid
