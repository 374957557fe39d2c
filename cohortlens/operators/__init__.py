"""DataFrame -> DataFrame operators: features, reports, quality, text, metrics."""
