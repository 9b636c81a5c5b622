"""Bus operators that match stop events to routes and derive links, visits and runs."""
