"""Models trained on the clinic's historical data."""
