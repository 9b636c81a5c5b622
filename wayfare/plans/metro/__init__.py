"""Jobs that process card taps and the metro network."""
