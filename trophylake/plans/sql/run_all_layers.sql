-- These three tables hide the stored ones, so that each step reads the one before.
WITH bronze_catalog AS ($ingest_catalog),
bronze_player_counts AS ($ingest_player_counts),
bronze_achievements AS ($ingest_achievements)
SELECT * FROM ($build_gold_game_summary)
