-- Each game's latest catalogue row.
SELECT * FROM bronze_catalog
WHERE appid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY appid
    ORDER BY pulled_at DESC, name DESC NULLS LAST, developer DESC NULLS LAST, publisher DESC NULLS LAST,
             positive DESC NULLS LAST, negative DESC NULLS LAST, owners DESC NULLS LAST, playtime DESC NULLS LAST,
             price DESC NULLS LAST, ccu DESC NULLS LAST, catalog_page DESC
) = 1
