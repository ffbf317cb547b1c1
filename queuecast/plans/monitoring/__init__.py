"""Performance monitoring for production forecasts and saved models."""
