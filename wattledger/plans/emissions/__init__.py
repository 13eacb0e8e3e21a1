"""Hourly smokestack readings, by far the largest table."""
