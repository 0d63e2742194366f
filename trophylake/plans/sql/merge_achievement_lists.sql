WITH earlier AS ($current_lists),
pulls AS (SELECT appid, max(pulled_at) AS pulled_at FROM bronze_achievements GROUP BY appid),
applied AS (
    SELECT appid, call_id FROM ($latest_lists) LEFT JOIN pulls USING (appid)
    WHERE pulled_at IS NULL OR fetched_at > pulled_at
), later AS (
    SELECT * FROM earlier WHERE appid NOT IN (SELECT appid FROM applied)
    UNION ALL
    SELECT appid, achievement_name, min(percentage)
    FROM ($list_elements) JOIN applied USING (appid, call_id)
    WHERE achievement_name IS NOT NULL AND percentage BETWEEN 0 AND 100
    GROUP BY appid, achievement_name
)
SELECT appid, achievement_name, earlier.percentage AS old_percentage, later.percentage AS new_percentage,
       CASE WHEN old_percentage IS NULL THEN 'inserted' WHEN new_percentage IS NULL THEN 'deleted'
            WHEN old_percentage <> new_percentage THEN 'updated' ELSE 'kept' END AS merge_action
FROM earlier FULL JOIN later USING (appid, achievement_name)
