"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand`, they are stable across task retries and repartitioning.
Different salts give independent values, so use a separate salt for each purpose.
"""

from __future__ import annotations

DEFAULT_SEED = 42


def random_sort_key(seed: int, salt: str, *keys: str) -> str:
    """Return a random 64-bit sort key. The hash is bijective on a single integer key, so distinct ids never tie."""
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(keys)})"


def random_index(size: int, seed: int, salt: str, *keys: str) -> str:
    """Return a uniform random integer in [0, size)."""
    return f"pmod({random_sort_key(seed, salt, *keys)}, {size}L)"


def random_fraction(seed: int, salt: str, *keys: str) -> str:
    """Return a uniform random double in [0, 1)."""
    return f"(shiftrightunsigned({random_sort_key(seed, salt, *keys)}, 11) / {2**53}D)"
