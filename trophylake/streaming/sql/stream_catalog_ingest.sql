SELECT crawl_id, catalog_page, appid, name, pulled_at FROM ($ingest_catalog)
