"""Jobs that process bus stop events and routes."""
