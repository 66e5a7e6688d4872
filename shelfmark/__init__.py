"""Shelfmark: retail analytics on Spark, from landed feeds to forecasts, scores and reports."""

__version__ = "0.1.0"
