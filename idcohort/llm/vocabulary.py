"""Tokenization, token counts and the vocabulary for the masked language model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from idcohort.llm.support.frames import checkpoint
from idcohort.llm.support.hashing import PrefixHashes, mix_hashes
from idcohort.llm.support.tasks import iter_chunks, to_text_buffer, iter_text_chunks

_SPACE, _MARK, _WORD = 0, 1, 2
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else _WORD if byte.isalnum() or not byte.isascii() else _MARK
    )
    for byte in (bytes([code]) for code in range(256))
)
_HASHED_BYTES = 1 << 16
_CHUNKS_PER_COUNT = 32


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit token hashes and the n + 1 offsets that delimit the n texts.

    A token is either a run of letters, digits and non-ASCII bytes, or any other single
    non-whitespace byte. ASCII letters are lowercased.
    """
    data, offsets = to_text_buffer(texts)
    lowercased = data.tobytes().lower()
    byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] & byte_classes[:-1]) != _WORD
    is_boundary[offsets] = True
    starts = np.flatnonzero((byte_classes != _SPACE) & is_boundary[:-1])
    stops = np.flatnonzero((byte_classes != _SPACE) & is_boundary[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    for chunk in iter_chunks(np.append(starts, len(byte_classes)), _HASHED_BYTES):
        byte_start = starts[chunk.start]
        byte_stop = stops[chunk.stop - 1]
        prefix_hashes = PrefixHashes(
            np.frombuffer(lowercased, np.uint8)[byte_start:byte_stop]
        )
        hashes[chunk] = mix_hashes(
            prefix_hashes.of(starts[chunk] - byte_start, stops[chunk] - starts[chunk])
        )
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def token_counts(texts: DataFrame) -> DataFrame:
    """Return the exact ``count`` of each ``token`` in the binary ``text`` column."""
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    return checkpoint(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )


@dataclass
class Vocabulary:
    """Maps the most frequent tokens to zero-based IDs and all others to one out-of-vocabulary ID.

    ``counts`` is indexed by token ID.
    """

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def most_frequent(cls, counts_df: DataFrame, size: int) -> Vocabulary:
        """Build a vocabulary of the ``size`` most frequent tokens in a ``token_counts`` result."""
        top_tokens = counts_df.orderBy(desc("count"), "token").limit(size).toArrow()
        hashes = top_tokens["token"].to_numpy()
        counts = top_tokens["count"].to_numpy()
        oov_count = (counts_df.agg(F.sum("count")).first()[0] or 0) - counts.sum()
        return cls(hashes, np.append(counts, oov_count + 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to token IDs."""
        return self._index.get_indexer(hashes) % len(self.counts)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch["text"][rows]
        for batch in batches
        for rows in iter_text_chunks(batch["text"])
    )
    while hashes := [
        hash_tokens(chunk)[0] for chunk in islice(chunks, _CHUNKS_PER_COUNT)
    ]:
        tokens_and_counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch(list(tokens_and_counts), ["token", "count"])
