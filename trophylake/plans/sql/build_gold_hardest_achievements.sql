SELECT * FROM ($build_silver_achievements) WHERE percentage > 0 ORDER BY percentage
