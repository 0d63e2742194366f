SELECT appid,
       CASE WHEN pulled_at IS NULL OR fetched_at > pulled_at THEN source.player_count
            ELSE target.player_count END AS player_count,
       greatest(pulled_at, fetched_at) AS counted_at,
       CASE WHEN pulled_at IS NULL THEN 'inserted' WHEN fetched_at > pulled_at THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM ($current_counts) AS target FULL JOIN ($latest_readings) AS source USING (appid)
