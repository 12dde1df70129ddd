"""Deterministic, hash-based random values.

Each value is a hash of a salt, which names its purpose, and the row's key. It therefore does not depend on row
order, file layout or task retries, and values with different salts are independent.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The five XXH64 primes and the seed that Spark uses.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SEED = 42


def random_key(salt: str, *keys: Column | str) -> Column:
    """Return a 64-bit sort key that puts rows in pseudorandom order."""
    return F.xxhash64(F.lit(salt), *keys)


def uniform(salt: str, *keys: Column | str) -> Column:
    """Sample from the uniform distribution on [0, 1)."""
    return F.shiftrightunsigned(random_key(salt, *keys), 11) * 2.0**-53


def standard_normal(salt: str, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log1p(-uniform(f"{salt} radius", *keys)))
    return radius * F.cos(2 * math.pi * uniform(f"{salt} angle", *keys))


def count_upper_bound(mean: float) -> int:
    """Return a bound that a Poisson or binomial count with this mean reaches with probability below 1e-16."""
    return math.ceil(mean + 9 * math.sqrt(mean) + 12)


def hash_longs(*columns: np.ndarray, seeds: np.ndarray | None = None) -> np.ndarray:
    """Compute Spark's ``xxhash64`` for int64 columns in NumPy, so a task can reproduce the plan's random values.

    ``seeds`` holds the hashes of any preceding columns.
    """
    prime1, prime2, _, prime4, prime5 = _PRIMES
    state = (
        np.full(len(columns[0]), _SEED, np.uint64)
        if seeds is None
        else seeds.view(np.uint64)
    )
    for column in columns:
        lane = column.astype(np.uint64) * prime2
        state = (state + prime5 + 8) ^ (lane << 31 | lane >> 33) * prime1
        state = _avalanche((state << 27 | state >> 37) * prime1 + prime4)
    return state.view(np.int64)


def hash_ints(column: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` for an int32 column in NumPy. See ``hash_longs``."""
    prime1, prime2, prime3, _, prime5 = _PRIMES
    state = (seeds.view(np.uint64) + (prime5 + 4)) ^ column.astype(
        np.uint32
    ) * np.uint64(prime1)
    return _avalanche((state << 23 | state >> 41) * prime2 + prime3).view(np.int64)


def uniform_from_hashes(hashes: np.ndarray) -> np.ndarray:
    """Reproduce ``uniform`` in NumPy from the hashes of its salt and keys."""
    return (hashes.view(np.uint64) >> 11) * 2.0**-53


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _PRIMES[1]
    state = (state ^ state >> 29) * _PRIMES[2]
    return state ^ state >> 32
