WITH pages AS ($page_states),
good AS (
    SELECT crawl_id, page, fetched_at FROM pages WHERE state = 'good' AND page >= 0
    QUALIFY page = row_number() OVER (PARTITION BY crawl_id ORDER BY page) - 1
), stops AS (
    SELECT crawl_id, count(page)::INTEGER AS stop_page, arg_max(fetched_at, page) AS last_good_at
    FROM (SELECT DISTINCT crawl_id FROM pages) LEFT JOIN good USING (crawl_id)
    GROUP BY crawl_id
)
SELECT crawl_id, stop_page,
       coalesce(max(state) FILTER (page = stop_page), 'missing') AS stop_reason,
       count(*) FILTER (page > stop_page) AS pages_ignored,
       last_good_at
FROM stops JOIN pages USING (crawl_id)
GROUP BY ALL
