WITH games AS (
    SELECT owners, ccu::HUGEINT AS ccu, player_count::HUGEINT AS official
    FROM ($current_catalog) JOIN ($current_counts) USING (appid)
    WHERE player_count >= 0
)
SELECT owners, count(*) AS games, count(*) - count(ccu) AS missing_ccu,
       count(*) FILTER (ccu <= 2 * official AND official <= 2 * ccu) AS within_factor_two,
       count(*) FILTER ((ccu > 1) <> (official > 1)) AS filter_disagreements,
       avg(abs(ccu - official)) AS mean_abs_error
FROM games
GROUP BY owners
