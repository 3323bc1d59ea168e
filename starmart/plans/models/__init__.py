"""Learned models over the crime feed: zones, arrest likelihood, forecasts."""
