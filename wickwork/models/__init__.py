"""Models fitted to candle data."""
