"""Indicator-based reports covering signals, risk, market-wide metrics and feature analysis."""
