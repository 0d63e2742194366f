SELECT *, CASE WHEN percentage < 1 THEN 'ultra_rare' WHEN percentage < 5 THEN 'very_rare'
               WHEN percentage < 20 THEN 'rare' WHEN percentage < 50 THEN 'uncommon' ELSE 'common' END AS rarity
FROM ($build_gold_hardest_achievements)
