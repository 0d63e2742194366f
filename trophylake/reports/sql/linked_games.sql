-- Pairs of games that share at least five names which at most 50 games use.
WITH names AS (
    SELECT * FROM (SELECT DISTINCT appid, achievement_name FROM bronze_achievements)
    WHERE appid IS NOT NULL AND achievement_name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY achievement_name) <= 50
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY appid) AS size FROM names
)
SELECT a.appid AS appid_a, b.appid AS appid_b, count(*) AS shared_names,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.achievement_name = b.achievement_name AND a.appid < b.appid
GROUP BY a.appid, b.appid, a.size, b.size
HAVING count(*) >= 5
