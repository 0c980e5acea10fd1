"""Forecasting, scoring, recommendation and anomaly detection models trained on sales history."""
