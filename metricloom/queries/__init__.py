"""Predefined queries. Each takes a SparkSession and an input directory, and returns a flat, printable DataFrame.

Queries call the operators and jobs with common preset options. Any tables are written to
a new directory under `spark.checkpoint.dir`; call the jobs directly to choose the output path.
"""
