"""Statistical models. Spark reduces the data to sufficient statistics before fitting."""
