"""Constants and default settings for the weather jobs."""

# Public forecast API endpoint and request settings.
ENDPOINT = "https://api.open-meteo.com/v1/forecast"
TIMEOUT_SECONDS = 30
DAYS_BACK = 1
WIND_SPEED_UNIT = "kmh"

# Time zone of the hour labels, also used to determine the current date.
ZONE = "Europe/Madrid"

# Default locations to fetch: city, latitude, longitude.
LOCATIONS = (
    ("Madrid", 40.4168, -3.7038),
    ("Barcelona", 41.3851, 2.1734),
    ("Sevilla", 37.3891, -5.9845),
    ("Valencia", 39.4699, -0.3763),
    ("Bilbao", 43.2630, -2.9350),
)

# Temperature bands from cold to hot, and the edges between them in °C.
BAND_NAMES = ("Helada", "Fria", "Templada", "Calida", "Muy calida")
BAND_EDGES = (0, 10, 20, 30)

# Supported write modes.
APPEND = "WRITE_APPEND"
TRUNCATE = "WRITE_TRUNCATE"

# Default start time for elapsed-time calculations.
ELAPSED_SINCE = "1970-01-01 00:00:00"
