"""DataFrame transformations for the export pipeline, and their shared helpers."""
