"""Incremental loads that wrap the plans with cursor tracking and table writes."""
