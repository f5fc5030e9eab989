"""Readers for bronze folders, consolidated tables, file listings, databases and message brokers."""
