"""Estimates, forecasts and other models trained on vehicle tracks."""
