"""Jobs that combine metro, bus and taxi data."""
