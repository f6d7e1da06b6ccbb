"""Readers and writers for CSV deliveries, partitioned tables, message logs and the catalog."""
