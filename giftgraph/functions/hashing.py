"""Deterministic id-based hashing and sampling, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5

HASH_RANGE = 2**32


def seeded_hash(vertex_id: Column, seed: int) -> Column:
    """Return the first eight hex digits of the MD5 of ``<seed>:<id>`` as an integer."""
    digest = md5(concat(lit(f"{seed}:"), vertex_id.cast("string")))
    return conv(digest.substr(1, 8), 16, 10).cast("bigint")


def is_held_out(vertex_id: Column) -> Column:
    """Check whether an id is in the 25% holdout set, whose labels must not be used for training."""
    return md5(vertex_id.cast("string")).substr(1, 1).isin("0", "1", "2", "3")
