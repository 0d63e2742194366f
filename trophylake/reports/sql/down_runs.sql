-- The distinct calls that found a service down, with a number that is the same within each unbroken run.
WITH judged AS (
    SELECT *, http_status IS NULL OR http_status = 429 OR http_status >= 500 AS is_down FROM ($all_calls)
)
SELECT *, row_number() OVER (PARTITION BY endpoint, caller_id ORDER BY fetched_at, call_id)
        - row_number() OVER (PARTITION BY endpoint, caller_id, is_down ORDER BY fetched_at, call_id) AS run
FROM judged
QUALIFY is_down
