"""Forecasting models that train on warehouse data and publish their predictions as marts."""
