WITH days AS (
    SELECT appid, timezone('UTC', fetched_at)::DATE AS reading_date, count(*) AS readings,
           max(player_count) AS peak_players, avg(player_count) AS avg_players
    FROM ($readings)
    WHERE player_count >= 0
    GROUP BY ALL
)
SELECT *,
       (SELECT avg(peak_players) FROM days
        WHERE appid = d.appid AND reading_date BETWEEN d.reading_date - 6 AND d.reading_date) AS avg_peak_7d,
       peak_players - (SELECT peak_players FROM days
                       WHERE appid = d.appid AND reading_date = d.reading_date - 1) AS peak_change,
       rank() OVER (PARTITION BY reading_date ORDER BY peak_players DESC) AS day_rank
FROM days AS d
