"""chirpline: short-post classification on Spark.

Turns RSS and Atom feed polls into typed entry tables, keeps only new entries
per feed, cleans and de-duplicates post text, trains and compares binary text
classifiers with MLlib, reports their quality, and scores batches and live
streams with a saved model.  Everything runs as DataFrame, MLlib and
Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
