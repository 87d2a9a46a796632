"""Fitted models: lag attribution, demand profiles, forecasts and risk scores."""
