"""Data sources and sinks: versioned Parquet tables, CSV dumps, databases and the run ledger."""
