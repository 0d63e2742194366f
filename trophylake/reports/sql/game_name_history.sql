WITH sightings AS (
    SELECT appid, pulled_at, max(name) AS name FROM bronze_catalog
    WHERE appid IS NOT NULL AND name IS NOT NULL
    GROUP BY appid, pulled_at
), flagged AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (PARTITION BY appid ORDER BY pulled_at) AS is_new FROM sightings
), numbered AS (
    SELECT *, (sum(is_new::INTEGER) OVER (PARTITION BY appid ORDER BY pulled_at))::INTEGER AS version_no FROM flagged
)
SELECT appid, version_no, name, min(pulled_at) AS valid_from,
       lead(min(pulled_at)) OVER (PARTITION BY appid ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY appid, version_no, name
