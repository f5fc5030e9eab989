"""Batch jobs that keep stored tables up to date and can be safely interrupted and rerun at any point."""
