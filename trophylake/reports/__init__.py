"""Reports on the raw and bronze data: difficulty, data quality, history and API call health."""
