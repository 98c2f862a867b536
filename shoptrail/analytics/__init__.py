"""Clickstream analytics queries, implemented as DataFrame transformations."""
