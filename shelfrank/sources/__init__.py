"""I/O for tables, CSV shards and reports, models and scratch space."""
