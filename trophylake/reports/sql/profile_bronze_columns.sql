-- Cells are compared as text, so -0.0 is first made 0.0, which it equals.
WITH achievements AS (SELECT * REPLACE (percentage + 0.0 AS percentage) FROM bronze_achievements),
cells AS (
    SELECT 'bronze_catalog' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_catalog) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_player_counts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_player_counts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_achievements', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM achievements)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), tally AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
       (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM information_schema.columns LEFT JOIN tally USING (table_name, column_name)
WHERE table_name IN ('bronze_catalog', 'bronze_player_counts', 'bronze_achievements')
GROUP BY table_name, column_name
