"""Streaming jobs whose output tables do not depend on micro-batch boundaries or restarts."""
