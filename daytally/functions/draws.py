"""Deterministic pseudorandom values derived from a seed and the row's values.

Unlike `rand`, the results are stable across row order, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """Hash `seed` and `keys` to a uniform value in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)
