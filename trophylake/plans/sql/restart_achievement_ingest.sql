$ingest_achievements
