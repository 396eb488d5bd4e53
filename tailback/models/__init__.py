"""Training, scoring and storage of forecasting models."""
