"""Output storage: versioned Parquet tables, their layouts, the control table and scratch space."""
