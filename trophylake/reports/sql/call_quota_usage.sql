WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY caller_id ORDER BY epoch_us(fetched_at) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    ) AS load
    FROM ($all_calls)
)
SELECT caller_id, timezone('UTC', fetched_at)::DATE AS call_date, count(*) AS calls, max(load) AS peak_24h,
       count(*) FILTER (load > 100000) AS calls_over_limit, count(*) FILTER (http_status = 429) AS throttled
FROM loads
GROUP BY caller_id, call_date
