"""Transformations from raw tables to features, recommendations and reports."""
