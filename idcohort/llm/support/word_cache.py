"""A fixed-size cache mapping short words to their token IDs, with vectorised lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from idcohort.llm.support.hashing import mix_hashes
from idcohort.llm.support.tasks import to_binary_array, to_text_buffer

# A slot holds a word and its value, each with a one-byte length prefix. Entries that do not fit
# are not cached.
_WORD_BYTES, _VALUE_BYTES = 24, 41
_OVERFLOW_MARKER = 255


class WordCache:
    """A direct-mapped cache of ``compute`` results. A slot collision evicts the existing entry.

    An entry takes 65 bytes, a third of what a dictionary needs, and cache hits allocate no
    per-word Python objects.
    """

    def __init__(self, compute: Callable[[str], bytes], slots: int) -> None:
        self._compute = compute
        self._words = np.zeros((slots, _WORD_BYTES // 8), np.uint64)
        self._values = np.zeros((slots, _VALUE_BYTES), np.uint8)
        self._values[:, 0] = _OVERFLOW_MARKER

    def get(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        keys = _to_padded_rows(words, _WORD_BYTES).view(np.uint64)
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = mix_hashes(hashes ^ column)
        slots = (hashes % np.uint64(len(self._words))).astype(np.intp)
        cached = self._values.take(slots, 0)
        is_hit = (self._words.take(slots, 0) == keys).all(axis=1) & (
            cached[:, 0] != _OVERFLOW_MARKER
        )

        misses = words.filter(~is_hit).to_numpy(zero_copy_only=False)
        computed = pa.array(list(map(self._compute, misses)), pa.binary())
        self._store(slots[~is_hit], keys[~is_hit], computed)
        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([_from_padded_rows(cached[is_hit]), computed]).take(
            result_indices
        )

    def _store(self, slots: np.ndarray, keys: np.ndarray, values: pa.Array) -> None:
        _, first_indices = np.unique(slots, return_index=True)
        cacheable = first_indices[
            keys.view(np.uint8)[first_indices, 0] != _OVERFLOW_MARKER
        ]
        self._words[slots[cacheable]] = keys[cacheable]
        self._values[slots[cacheable]] = _to_padded_rows(values, _VALUE_BYTES)[
            cacheable
        ]


def _to_padded_rows(strings: pa.Array, width: int) -> np.ndarray:
    """Encode each string as a length-prefixed, zero-padded row of ``width`` bytes."""
    data, bounds = to_text_buffer(strings)
    lengths = np.diff(bounds)
    rows = sliding_window_view(np.pad(data, (1, width)), width)[bounds[:-1]]
    rows[:, 0] = np.where(lengths < width, lengths, _OVERFLOW_MARKER)
    return rows * (np.arange(width, dtype=np.uint8) <= rows[:, :1])


def _from_padded_rows(rows: np.ndarray) -> pa.Array:
    payload_mask = np.arange(rows.shape[1] - 1, dtype=np.uint8) < rows[:, :1]
    return to_binary_array(
        rows[:, 1:][payload_mask], np.append(0, np.cumsum(rows[:, 0], dtype=np.int64))
    )
