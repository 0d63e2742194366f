SELECT * FROM bronze_achievements WHERE appid IS NOT NULL QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY appid)
