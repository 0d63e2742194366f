SELECT appid, count(*) AS achievements,
       count(*) FILTER (percentage = 0) AS never_unlocked,
       count(*) FILTER (percentage > 0 AND percentage < 1) AS ultra_rare,
       count(*) FILTER (percentage >= 1 AND percentage < 5) AS very_rare,
       count(*) FILTER (percentage >= 5 AND percentage < 20) AS rare,
       count(*) FILTER (percentage >= 20 AND percentage < 50) AS uncommon,
       count(*) FILTER (percentage >= 50) AS common
FROM ($current_lists)
GROUP BY appid
