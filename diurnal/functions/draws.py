"""Deterministic, hash-based random sampling.

Each random value is a hash of a seed and the row's key columns, so it is independent of row order and
partitioning, and stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring


def seeded_hash(seed: Column | int, *key_cols: str) -> Column:
    """Return the MD5 hex digest of `seed:value:value...`. Sorting by it gives a reproducible random order."""
    return md5(
        concat_ws(
            ":",
            lit(seed).cast("string"),
            *(col(name).cast("string") for name in key_cols)
        )
    )


def hash_bucket(hex_digest: Column, num_buckets: int) -> Column:
    """Map the first eight hex digits of a hash to a uniformly distributed bucket from 1 to `num_buckets`."""
    return (
        conv(substring(hex_digest, 1, 8), 16, 10).cast("bigint") % num_buckets + 1
    ).cast("int")
