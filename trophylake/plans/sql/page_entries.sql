-- Each entry of each good page, with its place on the page.
SELECT crawl_id, page, fetched_at, unnest(keys) AS key, unnest(entries) AS entry, generate_subscripts(keys, 1) AS place
FROM (SELECT *, json_keys(listing) AS keys, json_extract(listing, '$.*') AS entries
      FROM ($page_states) WHERE state = 'good')
