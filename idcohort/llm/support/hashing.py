"""Polynomial hashing of byte buffer substrings in constant time per substring."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Any odd number has an inverse modulo 2^64. This one is 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Buffers smaller than 2^21 bytes share one cached table of powers.
_DEFAULT_POWER_BITS = 21


class PrefixHashes:
    """Polynomial hashes modulo 2^64 of all prefixes of ``data``.

    Equal substrings have equal hashes regardless of position or buffer. Collisions are possible,
    so callers that need exact results must also compare the bytes.
    """

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        powers, self._inverse_powers = _compute_powers(
            base, max(len(data).bit_length(), _DEFAULT_POWER_BITS)
        )
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, powers[: len(data)], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings with the given start offsets and lengths."""
        sums = self._prefixes[starts + lengths] - self._prefixes[starts]
        return sums * self._inverse_powers[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given length, ordered by start offset."""
        sums = self._prefixes[length:] - self._prefixes[:-length]
        sums *= self._inverse_powers[: len(sums)]
        return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so the low bits are as well distributed as the high bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


@lru_cache(maxsize=2)
def _compute_powers(base: int, bits: int) -> np.ndarray:
    factors = np.empty((2, 1 << bits), np.uint64)
    factors[0], factors[1], factors[:, 0] = base, pow(base, -1, 1 << 64), 1
    return np.cumprod(factors, axis=1, out=factors)
