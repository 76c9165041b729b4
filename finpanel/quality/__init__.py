"""Data-quality checks. Each returns its findings as rows; the caller decides how to handle them."""
