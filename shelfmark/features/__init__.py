"""Product, customer, demand and calendar features, and the feature store.

Functions in this package expect the standardized names defined in ``shelfmark.sources.inputs``.
"""
