"""Fitted models: predictions, forecasts, adjusted ratings, weights and peer groups."""
