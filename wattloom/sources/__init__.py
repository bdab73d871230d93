"""I/O for landing zone files and stored tables."""
