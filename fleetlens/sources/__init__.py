"""Readers for the fleet tables, the metric topic and the inventory files."""
