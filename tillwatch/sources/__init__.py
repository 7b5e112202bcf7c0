"""I/O for landing tables, stored tables, message logs and the shared working directory."""
