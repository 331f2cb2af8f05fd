"""Models trained on stored price data."""
