"""Deterministic random values derived from a seed and a row key.

Unlike ``rand``, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), F.xxhash64(key))


def random_below(bound: int, key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed int from 0 to ``bound - 1``."""
    return F.pmod(random_bits(key, seed, salt), F.lit(bound)).cast("int")
