"""Readers for the input tables and spooled JSON lines."""
