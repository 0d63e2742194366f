-- Each element of each distinct call's achievement list.
SELECT call_id, appid, fetched_at, (place - 1)::INTEGER AS list_index,
       json_extract_string(element, '$.name') AS achievement_name,
       json_extract_string(element, '$.percent') AS percent_text,
       CASE WHEN regexp_full_match(percent_text, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?|NaN')
            THEN TRY_CAST(percent_text AS DOUBLE) END AS percentage
FROM (SELECT call_id, appid, fetched_at, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
      FROM ($achievement_answers))
