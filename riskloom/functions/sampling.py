"""Deterministic sampling and shuffling based on hashed row ids, reproducible across retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_FRACTION_BITS = 53


def shuffle_key(*id_cols: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit sort key. `purpose` salts the hash, so different values give independent orderings."""
    return F.xxhash64(F.lit(purpose), F.lit(seed), *id_cols)


def in_sample(
    *id_cols: Column | str, rate: float, purpose: str, seed: int = SEED
) -> Column:
    """Return true for a fraction `rate` of ids. A higher rate selects a superset of the ids at a lower rate."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a sample rate lies between 0 and 1, not at {rate}")
    hash_value = F.shiftrightunsigned(
        shuffle_key(*id_cols, purpose=purpose, seed=seed), 64 - _FRACTION_BITS
    )
    return hash_value < int(rate * 2**_FRACTION_BITS)
