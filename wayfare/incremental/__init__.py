"""Persisted tables that are updated incrementally with new or late data instead of being fully rebuilt."""
