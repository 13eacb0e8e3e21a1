"""Hourly electricity demand: loading, screening, imputation and allocation to states."""
