"""Runnable jobs. Each takes a SparkSession and a data directory and returns its result.

Jobs that write output also accept `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A job overwrites only the subdirectories named after its outputs. The `.sql`
files alongside the jobs define the same results in plain SQL.
"""
