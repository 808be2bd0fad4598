"""Row-level hash expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash. Unlike ``xxhash64``, it distinguishes ``(null, 1)`` from ``(1, null)``."""
    return xxhash64(lit(seed), *columns, *(isnull(column) for column in columns))


def checksum_term(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a row hash that can be summed without overflow into an order-independent checksum."""
    return row_hash(columns, seed).cast("decimal(28,0)")


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / float(2**52)
