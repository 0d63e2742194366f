SELECT 'players' AS endpoint, * FROM player_responses
UNION
SELECT 'achievements' AS endpoint, * FROM achievement_responses
