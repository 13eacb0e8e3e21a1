"""Data quality checks on raw and cleaned tables. Each returns its results and, with `strict`, raises on failure."""
