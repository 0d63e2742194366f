WITH factors AS (
    SELECT ease, unnest(['achievements', 'playtime', 'positive', 'negative', 'players']) AS factor,
           unnest([length, playtime, positive, negative, player_count]) AS value
    FROM ($game_difficulty) LEFT JOIN ($current_catalog) USING (appid) LEFT JOIN ($current_counts) USING (appid)
)
SELECT factor, count(*) AS games, nullif(corr(ln(1 + value::DOUBLE), ease), 'NaN') AS correlation
FROM factors
WHERE value >= 0
GROUP BY factor
