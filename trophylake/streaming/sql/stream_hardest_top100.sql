SELECT (row_number() OVER (ORDER BY min(percentage), appid, achievement_name))::INTEGER AS rank_no,
       appid, achievement_name, min(percentage) AS percentage
FROM ($silver)
WHERE achievement_name IS NOT NULL AND percentage > 0 AND percentage <= 100
GROUP BY appid, achievement_name
QUALIFY rank_no <= 100
