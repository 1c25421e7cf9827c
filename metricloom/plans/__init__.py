"""Batch jobs that read an input folder and write an output folder. Each is safe to interrupt and rerun."""
