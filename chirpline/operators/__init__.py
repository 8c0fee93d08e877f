"""DataFrame -> DataFrame operators: dedup, splits, marks, features, metrics."""
