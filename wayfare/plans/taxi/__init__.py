"""Jobs that process taxi GPS pings."""
