"""Output sinks: Parquet tables, exposition text files and gateways."""
