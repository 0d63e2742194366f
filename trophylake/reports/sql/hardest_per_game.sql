SELECT appid, (row_number() OVER (PARTITION BY appid ORDER BY percentage, achievement_name))::INTEGER AS rank_no,
       achievement_name, percentage
FROM ($current_lists)
WHERE percentage > 0
QUALIFY rank_no <= 3
