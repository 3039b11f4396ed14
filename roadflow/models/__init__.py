"""Forecasting, detection and clustering models trained on historical readings."""
