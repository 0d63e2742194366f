WITH games AS (SELECT appid, count(*) AS n, count(name) AS named FROM bronze_catalog GROUP BY appid),
counts AS (SELECT appid, count(*) AS n FROM bronze_player_counts GROUP BY appid),
lists AS (SELECT appid, count(*) AS n, max(player_count) AS players FROM bronze_achievements GROUP BY appid),
kept AS (SELECT appid, count(*) AS n FROM ($silver) GROUP BY appid)
SELECT appid, coalesce(games.n, 0) AS catalog_rows, coalesce(counts.n, 0) AS count_rows,
       coalesce(lists.n, 0) AS achievement_rows, coalesce(kept.n, 0) AS silver_rows,
       CASE WHEN silver_rows > 0 THEN 'in_silver' WHEN players > 1 THEN 'too_few_achievements'
            WHEN achievement_rows > 0 THEN 'too_few_players' WHEN count_rows > 0 THEN 'no_achievements'
            WHEN named > 0 THEN 'never_counted' ELSE 'unnamed' END AS fate,
       (count_rows > 0 AND catalog_rows = 0) OR (achievement_rows > 0 AND count_rows = 0) AS is_orphan
FROM games FULL JOIN counts USING (appid) FULL JOIN lists USING (appid) LEFT JOIN kept USING (appid)
WHERE appid IS NOT NULL
