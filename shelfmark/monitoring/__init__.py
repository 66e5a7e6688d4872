"""Monitoring: feature and prediction drift, baselines, and the health of scheduled jobs."""
