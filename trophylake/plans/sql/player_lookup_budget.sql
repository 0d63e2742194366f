SELECT row_number() OVER (ORDER BY pulled_at, catalog_page, appid, name) AS call_no, appid, name
FROM bronze_catalog
WHERE appid IS NOT NULL AND name IS NOT NULL
QUALIFY call_no <= 100000
