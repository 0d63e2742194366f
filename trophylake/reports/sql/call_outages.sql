SELECT endpoint, first(call_id ORDER BY fetched_at, call_id) AS first_call_id, caller_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS calls, count(DISTINCT appid) AS games
FROM ($down_runs)
GROUP BY endpoint, caller_id, run
HAVING count(*) >= 3
