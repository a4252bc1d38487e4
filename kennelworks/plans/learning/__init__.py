"""Prediction, forecasting and clustering models trained on historical records."""
