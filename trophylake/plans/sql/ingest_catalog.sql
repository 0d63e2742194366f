WITH accepted AS (
    SELECT *, TRY_CAST(key AS BIGINT) AS appid,
           [CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN TRY_CAST(text AS BIGINT) END
            FOR text IN json_extract_string(entry, ['positive', 'negative', 'playtime', 'ccu'])] AS numbers
    FROM ($page_entries) JOIN ($resume_catalog_crawls) USING (crawl_id)
    WHERE page >= 0 AND page < stop_page AND regexp_full_match(key, '[0-9]{1,18}') AND json_type(entry) = 'OBJECT'
)
SELECT crawl_id, appid, entry ->> 'name' AS name, entry ->> 'developer' AS developer,
       entry ->> 'publisher' AS publisher, numbers[1] AS positive, numbers[2] AS negative,
       entry ->> 'owners' AS owners, numbers[3] AS playtime, entry ->> 'price' AS price, numbers[4] AS ccu,
       page::BIGINT AS catalog_page, fetched_at AS pulled_at
FROM accepted
QUALIFY place = max(place) OVER (PARTITION BY crawl_id, page, appid)
