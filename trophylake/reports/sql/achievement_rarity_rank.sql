SELECT *, rank() OVER (PARTITION BY appid ORDER BY percentage) AS game_rank,
       rank() OVER (ORDER BY percentage) AS global_rank,
       (rank() OVER (ORDER BY percentage) - 1) / count(*) OVER () AS rarer_share
FROM ($current_lists)
WHERE percentage > 0
