"""Minimizer-based sampling of suffixes to sort, so identical passages select the same suffixes.

The anchor (minimizer) of a text window is its fixed-length substring with the smallest hash.
Identical windows have the same anchor at the same offset. Consecutive windows usually share an
anchor and are merged into a segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from idcohort.llm.support.hashing import HASH_BASE, PrefixHashes

# Windows per block, sized so that a block's arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 16
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def find_anchored_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield segments covering every window of the texts delimited by ``bounds``, block by block.

    Each segment has its text's ``row``, its ``start`` and ``size`` within that text, the number of
    bytes before its anchor (``lead``), and the anchor's ``fingerprint``.

    Periodic text would produce an identical segment every few bytes. Only the first is kept, and
    the whole run is emitted as one segment flagged ``periodic``, meaning it is known to repeat.
    """
    # Also split segments where windows start or stop crossing a text boundary.
    split_points = np.sort(np.concatenate([bounds, bounds - window + 1]))
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        block = data[block_start : block_start + _BLOCK_SIZE + window - 1]
        hashes = PrefixHashes(block)
        ngram_hashes = hashes.of_all(anchor)
        ranks = (ngram_hashes * np.uint64(HASH_BASE)) & ~_LOW_32_BITS_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(ranks, window - anchor + 1)

        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [block_start, block_start + len(minimizers)]
                    )
                )
            ]
            - block_start
        ] = True
        segment_bounds = np.flatnonzero(is_boundary)
        starts = segment_bounds[:-1]
        sizes = np.diff(segment_bounds) + window - 1
        rows = np.searchsorted(bounds, block_start + starts, "right") - 1
        anchor_positions = (minimizers[starts] & _LOW_32_BITS_MASK).astype(np.int64)
        keep_mask = block_start + starts + window <= bounds[rows + 1]

        is_periodic = np.zeros(len(starts), bool)
        is_repeat_candidate = (
            keep_mask[1:] & (np.diff(rows) == 0) & (np.diff(sizes) == 0)
        )
        for first, last in _find_true_runs(
            is_repeat_candidate & (np.diff(hashes.of(starts, sizes)) == 0)
        ):
            run = block[starts[first] : starts[last] + sizes[last]]
            period = starts[first + 1] - starts[first]
            if np.array_equal(run[period:], run[:-period]):
                keep_mask[first + 1 : last] = False
                is_periodic[last], starts[last], sizes[last] = (
                    True,
                    starts[first],
                    len(run),
                )

        segments = {
            "row": rows,
            "start": block_start + starts - bounds[rows],
            "size": sizes,
            "lead": anchor_positions - starts,
            "fingerprint": ngram_hashes[anchor_positions].view(np.int64),
            "periodic": is_periodic,
        }
        yield {name: values[keep_mask] for name, values in segments.items()}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
