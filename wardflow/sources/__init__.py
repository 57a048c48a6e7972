"""I/O for source tables, CSV deliveries, extracts, persistent stores and scratch storage."""
