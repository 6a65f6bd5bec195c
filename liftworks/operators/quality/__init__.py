"""Data quality checks. Each returns its results as rows; the calling job decides whether to fail."""
