SELECT appid, count(*) AS row_count, quantile_cont(percentage, 0.25) AS p25, quantile_cont(percentage, 0.5) AS p50,
       quantile_cont(percentage, 0.75) AS p75
FROM ($silver)
WHERE percentage BETWEEN 0 AND 100
GROUP BY appid
