"""I/O for input tables, stored tables, files and external services."""
