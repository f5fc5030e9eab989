"""Structured Streaming jobs.

Late events must never be dropped, which rules out watermarks, and without watermarks Spark's state stores would
grow unbounded. Stateful jobs therefore keep their state in tables and update them on each micro-batch.
"""
