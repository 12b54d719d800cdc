"""Read-only reports on weather data and its ingestion."""
