"""The end-to-end build pipeline and analyst-facing views over its output tables."""
