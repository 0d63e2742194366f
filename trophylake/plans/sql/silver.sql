-- The bronze rows that are in silver, with all their columns.
SELECT * FROM bronze_achievements
WHERE appid IS NOT NULL AND player_count > 1
QUALIFY count(*) OVER (PARTITION BY appid) >= 10
