"""The bucket partition transform from the Apache Iceberg table specification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's `hash` is 32-bit Murmur3 with seed 42, and each argument's hash seeds the next. This is the only
# integer that hashes to 0, so the next argument is hashed with seed 0, as the specification requires.
_SEED_RESET_VALUE = -1693959553


def bucket_id(key: Column, num_buckets: int) -> Column:
    """Return an integer key's Murmur3 hash with the sign bit cleared, modulo `num_buckets`, or null for a null key."""
    key_hash = F.hash(F.lit(_SEED_RESET_VALUE), key.cast("bigint"))
    return F.when(key.isNotNull(), key_hash.bitwiseAND(0x7FFFFFFF) % num_buckets)
