-- Each studio of each catalogue row, with the smallest studio that chains of such rows connect it to.
WITH RECURSIVE roles AS (
    SELECT appid, lower(trim(developer, ' ')) AS developer, lower(trim(publisher, ' ')) AS publisher
    FROM bronze_catalog
), credits AS (
    SELECT appid, unnest([developer, publisher]) AS studio, unnest([publisher, developer]) AS partner FROM roles
), links AS (
    SELECT DISTINCT studio, partner FROM credits
), reached AS (
    SELECT studio, studio AS origin FROM credits WHERE studio <> ''
    UNION
    SELECT partner, origin FROM reached JOIN links USING (studio) WHERE origin < partner
)
SELECT appid, studio, network_id
FROM credits JOIN (SELECT studio, min(origin) AS network_id FROM reached GROUP BY studio) USING (studio)
