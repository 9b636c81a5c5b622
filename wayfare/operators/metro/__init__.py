"""Metro operators: build trips from taps, assign routes and timelines, and aggregate the results."""
