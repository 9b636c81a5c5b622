"""Transit analytics on Spark: fare-card taps, bus stop events and taxi GPS pings."""

__version__ = "0.1.0"
