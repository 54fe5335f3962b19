"""Features, models and forecasts of daily demand."""
