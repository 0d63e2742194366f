WITH numbered AS (
    SELECT row_number() OVER (ORDER BY player_count DESC NULLS LAST, appid, name NULLS LAST) AS call_no,
           appid, name, player_count, coalesce(outcome IN ('no_list', 'empty_list', 'ok'), false) AS succeeded
    FROM bronze_player_counts LEFT JOIN ($latest_achievement_answers) USING (appid)
    WHERE appid IS NOT NULL
)
SELECT *, (sum(succeeded::INTEGER) OVER (ORDER BY call_no))::BIGINT AS budget_used
FROM numbered
QUALIFY budget_used - succeeded::INTEGER < 100000
