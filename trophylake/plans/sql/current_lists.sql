-- Each game's current list: the named, valid achievements of its latest pull, one per name.
SELECT appid, achievement_name, min(percentage) AS percentage
FROM ($latest_pull_rows)
WHERE achievement_name IS NOT NULL AND percentage BETWEEN 0 AND 100
GROUP BY appid, achievement_name
