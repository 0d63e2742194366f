-- Each distinct achievement call with its outcome and, if it brought one, its list.
WITH parsed AS (
    SELECT DISTINCT call_id, appid, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS answer
    FROM achievement_responses
), listed AS (
    SELECT *, json_extract(answer, '$.achievementpercentages.achievements') AS list FROM parsed
)
SELECT call_id, appid, fetched_at,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN json_array_length(list) = 0 THEN 'empty_list'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome IN ('empty_list', 'ok') THEN json_extract(list, '$[*]') END AS elements
FROM listed
