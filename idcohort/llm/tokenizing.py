"""Tokenise documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from idcohort.llm.support.tasks import (
    to_binary_array,
    prepare_workers,
    concat_ranges,
    to_text_buffer,
    iter_text_chunks,
)
from idcohort.llm.support.word_cache import WordCache

TOKEN_DTYPE = np.dtype("<u4")
"""Storage type of a token ID in the binary ``ids`` columns."""

_CACHED_WORDS = 1 << 19
_SUFFIX_CACHE_SIZE = 4096
_MAX_SUFFIX_LENGTH = 16

# Latin letters that remain alphabetic when lowercased.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_PUNCTUATION = tuple(punctuation)

# The fast path is enabled only if it produces the same IDs as the tokenizer for this text.
_PROBE_TEXT = (
    f" The cat's  paws,\tunreadable camelCase:\r\n\nÉté?! 3.50 (ΟΔΟΣ) 東京 {_LETTERS} "
)
_PROBE_TEXT += " ".join(f"end{mark}s" for mark in _PUNCTUATION)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split into pieces of up to ``max_tokens``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian uint32 values). Other columns are
    dropped. Null or empty text produces only the end token. Each row is treated as a separate
    document, even if its ID is null or duplicated. Empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    definition = Path(tokenizer_path).read_text("utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition)
        for batch in batches:
            for row_slice in iter_text_chunks(batch["text"]):
                ids, bounds = encoder.encode(batch["text"][row_slice])
                with_end_tokens = np.insert(
                    ids, bounds[1:], end_id
                ), bounds + np.arange(len(bounds))
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], *with_end_tokens, max_tokens
                )

    prepare_workers(docs.sparkSession)
    text = make_valid_utf8(coalesce(col(text_col), lit("")))
    texts = docs.select(col(id_col).alias("doc_id"), text.alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["doc_id"], *piece_schema])
    )


class Encoder:
    """Encodes texts as token IDs without special tokens, padding or truncation.

    If the tokenizer discards whitespace, tokens never span it, so texts are encoded word by word.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = WordCache(_WordEncoder(self._tokenizer).encode, _CACHED_WORDS)
        fast_path_ids = b"".join(
            self._words.get(pa.array(_PROBE_TEXT.split())).to_pylist()
        )
        self.works_by_word = fast_path_ids == _ids(self._tokenizer, _PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and their n + 1 boundary offsets."""
        if self.works_by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            data, bounds = to_text_buffer(
                self._words.get(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            bounds = bounds[words.offsets.to_numpy()]
        else:
            ids = pa.array([_ids(self._tokenizer, text) for text in texts.to_pylist()])
            data, bounds = to_text_buffer(ids)
        return data.view(TOKEN_DTYPE), bounds // TOKEN_DTYPE.itemsize


class _WordEncoder:
    """Encodes single words.

    Normalisation and pre-tokenisation dominate tokenizer runtime. Letters up to the end of the word
    or its first punctuation mark bypass both: they are mapped through a per-character lookup table
    and passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._ending = lru_cache(_SUFFIX_CACHE_SIZE)(partial(_ids, tokenizer))
        self._spellings = {
            ord(letter): _preprocess_text(tokenizer, letter) for letter in _LETTERS
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._letters = (
            "" if any(token[:1].isalpha() for token in added_tokens) else _LETTERS
        )

    def encode(self, word: str) -> bytes:
        """Return the word's token IDs as packed bytes."""
        suffix = word.lstrip(self._letters)
        if suffix and not (
            suffix.startswith(_PUNCTUATION) and len(suffix) <= _MAX_SUFFIX_LENGTH
        ):
            return _ids(self._tokenizer, word)
        tokens = self._tokenize(word.removesuffix(suffix).translate(self._spellings))
        return pack(f"<{len(tokens)}I", *[token.id for token in tokens]) + self._ending(
            suffix
        )


def _ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
    ).tobytes()


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    """Apply the tokenizer's normalisation and pre-tokenisation steps to ``text``."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return text
    return "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one cached encoder per Python worker so its word cache is reused across tasks."""
    return Encoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-np.diff(bounds) // max_tokens)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    piece_bounds = np.append(bounds[row_indices] + piece_indices * max_tokens, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids, piece_bounds * TOKEN_DTYPE.itemsize),
        }
    )
