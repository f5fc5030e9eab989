"""Sync data lake tables with their source database tables using change data capture (CDC) on Spark."""

__version__ = "0.1.0"
