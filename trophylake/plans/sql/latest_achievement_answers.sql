SELECT * FROM ($achievement_answers)
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, call_id DESC) = 1
