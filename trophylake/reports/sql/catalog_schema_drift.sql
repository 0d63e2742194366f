WITH entries AS (
    SELECT * FROM ($page_entries) QUALIFY place = max(place) OVER (PARTITION BY crawl_id, page, key)
), fields AS (
    SELECT crawl_id, page, key, fetched_at, unnest(json_keys(entry)) AS field_name,
           unnest(json_type(entry, '$.*')) AS kind, generate_subscripts(json_keys(entry), 1) AS place
    FROM entries
    WHERE json_type(entry) = 'OBJECT'
)
SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS entries, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
       field_name IN ('appid', 'name', 'developer', 'publisher', 'positive', 'negative', 'owners', 'playtime',
                      'price', 'ccu') AS is_declared
FROM (SELECT * FROM fields QUALIFY place = max(place) OVER (PARTITION BY crawl_id, page, key, field_name))
GROUP BY ALL
