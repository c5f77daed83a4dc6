"""Models trained on observations and forecasts."""
