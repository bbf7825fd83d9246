"""Data I/O: declared schemas, CSV, the raw sales feed and stored tables for restartable jobs."""
