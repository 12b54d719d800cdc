"""Fetch, load, curate and analyse hourly weather data on Spark."""

__version__ = "0.1.0"
