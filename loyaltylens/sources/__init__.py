"""Typed reads, full-refresh loads, publishing and stand-in data generation."""
