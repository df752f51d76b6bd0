"""Forecasting models that are backtested against the trailing-mean baseline."""
