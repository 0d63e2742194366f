WITH games AS (
    SELECT *, string_split(replace(owners, ',', ''), ' .. ') AS ends,
           regexp_full_match(replace(owners, ',', ''), '[0-9]{1,18} [.][.] [0-9]{1,18}') AS is_range
    FROM ($current_catalog)
)
SELECT appid, nullif(trim(name, ' '), '') AS name, nullif(trim(developer, ' '), '') AS developer,
       nullif(trim(publisher, ' '), '') AS publisher,
       CASE WHEN is_range THEN ends[1]::BIGINT END AS owners_low,
       CASE WHEN is_range THEN ends[2]::BIGINT END AS owners_high,
       CASE WHEN regexp_full_match(price, '[0-9]{1,9}') THEN price::BIGINT END AS price_cents,
       CASE WHEN positive >= 0 AND negative >= 0 THEN positive / nullif(positive::HUGEINT + negative, 0) END AS positive_share,
       CASE WHEN player_count >= 0 THEN player_count END AS player_count
FROM games LEFT JOIN ($current_counts) USING (appid)
