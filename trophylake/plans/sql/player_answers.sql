-- Each distinct player count call with its outcome and, if that is ok, its count.
WITH parsed AS (
    SELECT DISTINCT call_id, appid, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS answer
    FROM player_responses
), valued AS (
    SELECT *,
           json_type(answer, '$.response.player_count') AS kind,
           json_extract_string(answer, '$.response.player_count') AS text,
           CASE WHEN kind = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS BIGINT)
                WHEN regexp_full_match(text, '-?[0-9]+') THEN TRY_CAST(text AS BIGINT) END AS number
    FROM parsed
)
SELECT call_id, appid, fetched_at,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'no_count'
            WHEN number IS NULL THEN 'bad_count'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN number END AS parsed_count
FROM valued
