"""Prices, sales reports, monitoring and forecasts."""
