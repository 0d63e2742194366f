WITH buckets AS (
    SELECT bucket_low::INTEGER AS bucket_low, count(appid) AS row_count, count(DISTINCT appid) AS games
    FROM range(0, 100, 5) AS lows(bucket_low)
    LEFT JOIN ($silver)
      ON percentage >= bucket_low AND (percentage < bucket_low + 5 OR (bucket_low = 95 AND percentage = 100))
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (ORDER BY bucket_low) / nullif(sum(row_count) OVER (), 0) AS cumulative_share
FROM buckets
