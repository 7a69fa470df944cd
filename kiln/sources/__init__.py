"""Readers and declared schemas: Parquet tables, CSV dumps, JDBC, connectors, collections."""
