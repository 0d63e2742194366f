SELECT band_low, count(*) AS games, avg(size) AS avg_achievements, avg(ease) AS avg_completion_percent
FROM ($silver_game_bands)
GROUP BY band_low
