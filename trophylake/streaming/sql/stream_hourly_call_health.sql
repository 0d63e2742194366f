SELECT endpoint, caller_id, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(*) AS calls, count(*) FILTER (http_status IS NULL) AS no_reply,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS other_errors,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_calls
FROM ($all_calls)
GROUP BY ALL
