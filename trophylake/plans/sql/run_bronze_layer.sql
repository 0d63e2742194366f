-- The first three tables hide the stored ones, so that each step reads the one before.
WITH bronze_catalog AS ($ingest_catalog),
bronze_player_counts AS ($ingest_player_counts),
bronze_achievements AS ($ingest_achievements),
games AS (SELECT appid, count(*) AS n FROM bronze_catalog GROUP BY appid),
counts AS (SELECT appid, count(*) AS n, min(player_count) AS player_count FROM bronze_player_counts GROUP BY appid),
lists AS (SELECT appid, count(*) AS n FROM bronze_achievements GROUP BY appid)
SELECT appid, games.n AS catalog_rows, coalesce(counts.n, 0) AS count_rows,
       coalesce(lists.n, 0) AS achievement_rows, player_count
FROM games LEFT JOIN counts USING (appid) LEFT JOIN lists USING (appid)
