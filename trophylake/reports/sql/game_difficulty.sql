SELECT appid, count(*) AS length, avg(percentage) AS ease, min(percentage) FILTER (percentage > 0) AS hardest
FROM ($current_lists)
GROUP BY appid
