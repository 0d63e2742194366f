WITH RECURSIVE links AS (
    SELECT unnest([appid_a, appid_b]) AS appid, unnest([appid_b, appid_a]) AS neighbour FROM ($linked_games)
), reached AS (
    SELECT appid, appid AS origin FROM bronze_achievements WHERE appid IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (appid) WHERE origin < neighbour
)
SELECT appid, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY appid
