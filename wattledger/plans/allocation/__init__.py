"""Allocation of plant-level generation and fuel totals to generators and their owners."""
