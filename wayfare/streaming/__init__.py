"""Tables kept up to date by Structured Streaming as feed data arrives.

Rows can arrive days late and must not be dropped, so no job uses a watermark. Speeds and latest
positions use Spark's built-in stateful aggregations. Results that depend on the order of a card's or
vehicle's rows are corrected in each micro-batch from stored history, using the batch jobs' operators.
"""
