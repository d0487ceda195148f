"""Training, persistence and scoring for models fitted on market data."""
