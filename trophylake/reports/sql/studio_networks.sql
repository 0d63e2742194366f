WITH credited AS ($studio_credits),
networks AS (
    SELECT network_id, count(DISTINCT studio) AS network_studios, count(DISTINCT appid) AS network_games
    FROM credited
    GROUP BY network_id
)
SELECT DISTINCT studio, network_id, network_studios, network_games FROM credited JOIN networks USING (network_id)
