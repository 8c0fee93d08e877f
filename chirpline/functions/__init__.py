"""Column -> Column expressions: text cleaning, feed URLs and feed dates."""
