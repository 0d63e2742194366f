SELECT call_id, list_index, appid, achievement_name, percentage, fetched_at AS pulled_at FROM ($list_elements)
