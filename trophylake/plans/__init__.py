"""Jobs that fetch API responses and load and maintain the bronze, silver and gold layers."""
