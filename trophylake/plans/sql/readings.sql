-- The distinct calls that brought a player count.
SELECT call_id, appid, fetched_at, parsed_count AS player_count FROM ($player_answers) WHERE outcome = 'ok'
