"""Cleaning and flattening of landed exports and API responses into typed tables."""
