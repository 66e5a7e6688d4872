"""Reporting tables for dashboards and lookups."""
