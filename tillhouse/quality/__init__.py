"""Data quality checks that return failing rows, and the quality gate that summarizes them."""
