WITH runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2025-03-04 00:00:00Z'), (2, TIMESTAMPTZ '2025-03-06 00:00:00Z'),
           (3, TIMESTAMPTZ '2025-03-23 00:00:00Z'), (4, TIMESTAMPTZ 'infinity')
), page_runs AS (
    SELECT crawl_id, page AS catalog_page, max(min(run_no)) OVER (PARTITION BY crawl_id ORDER BY page) AS run_no
    FROM catalog_pages JOIN runs ON landed_at < cutoff
    WHERE page >= 0
    GROUP BY crawl_id, page
), catalog AS (
    SELECT run_no, appid, name FROM ($ingest_catalog) JOIN page_runs USING (crawl_id, catalog_page)
), counts AS (
    SELECT greatest(seen_in, named_in) AS run_no, appid, player_count
    FROM ($player_call_outcomes)
    JOIN (SELECT call_id, min(run_no) AS seen_in FROM player_responses JOIN runs ON landed_at < cutoff GROUP BY call_id)
        USING (call_id)
    JOIN (SELECT appid, min(run_no) AS named_in FROM catalog WHERE name IS NOT NULL GROUP BY appid) USING (appid)
), achievements AS (
    SELECT greatest(seen_in, counted_in) AS run_no, appid
    FROM ($list_elements)
    JOIN (SELECT call_id, min(run_no) AS seen_in FROM achievement_responses JOIN runs ON landed_at < cutoff GROUP BY call_id)
        USING (call_id)
    JOIN (SELECT appid, min(run_no) AS counted_in FROM counts GROUP BY appid) USING (appid)
)
SELECT run_no, appid, count(listed) AS catalog_rows, count(player_count) AS count_rows,
       count(element) AS achievement_rows, max(player_count) AS peak_players
FROM (SELECT *, 1 AS listed FROM catalog
      UNION ALL BY NAME SELECT * FROM counts
      UNION ALL BY NAME SELECT *, 1 AS element FROM achievements)
GROUP BY run_no, appid
