WITH labelled AS (
    SELECT appid, percentage, coalesce(owners, 'unknown') AS owners,
           CASE WHEN price IS NULL OR NOT regexp_full_match(price, '[0-9]{1,9}') THEN 'unknown'
                WHEN TRY_CAST(price AS INTEGER) = 0 THEN 'free'
                WHEN TRY_CAST(price AS INTEGER) < 1000 THEN 'budget' ELSE 'full' END AS price_band
    FROM ($current_lists) LEFT JOIN ($current_catalog) USING (appid)
)
SELECT owners, price_band, count(DISTINCT appid) AS games, count(*) AS achievements,
       avg(percentage) AS avg_completion_percent
FROM labelled
GROUP BY CUBE (owners, price_band)
