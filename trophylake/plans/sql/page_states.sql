-- Each distinct catalogue page, and whether it is good or why not.
WITH trimmed AS (
    SELECT DISTINCT crawl_id, page, fetched_at, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS text,
           CASE WHEN json_valid(body) THEN body END AS listing
    FROM catalog_pages
)
SELECT crawl_id, page, fetched_at, listing,
       CASE WHEN coalesce(text, '') = '' THEN 'no_body'
            WHEN NOT starts_with(text, '{') THEN 'not_object'
            WHEN listing IS NULL THEN 'cut_off'
            WHEN len(json_keys(listing)) = 0 THEN 'empty_object'
            ELSE 'good' END AS state
FROM trimmed
