"""Candle data sources and storage."""
