SELECT good.appid, good.player_count AS last_good_count, good.fetched_at AS last_good_at,
       count(*) AS failed_calls, max(later.fetched_at) AS last_failed_at
FROM ($latest_readings) AS good
JOIN ($player_answers) AS later
  ON later.appid = good.appid AND (later.fetched_at, later.call_id) > (good.fetched_at, good.call_id)
WHERE good.player_count > 1
GROUP BY ALL
