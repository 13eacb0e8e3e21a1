"""Readers for raw tables and input files, and the warehouse that stores job outputs."""
