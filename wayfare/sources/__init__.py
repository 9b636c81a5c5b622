"""Readers and writers for input tables, raw files, side files, exports and output tables."""
