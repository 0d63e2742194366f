WITH measures AS (
    SELECT call_id, count(list_index) AS list_length, count(list_index) - count(achievement_name) AS unnamed,
           count(list_index) - count(percent_text) AS missing_percents,
           count(percent_text) - count(percentage) AS bad_percents
    FROM ($achievement_answers) LEFT JOIN ($list_elements) USING (call_id)
    WHERE elements IS NOT NULL
    GROUP BY call_id
)
SELECT * FROM (SELECT call_id, appid, outcome FROM ($achievement_answers)) LEFT JOIN measures USING (call_id)
