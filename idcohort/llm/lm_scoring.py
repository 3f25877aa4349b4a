"""Score documents by masked pseudo-likelihood (Salazar et al., ACL 2020).

Each token is masked in turn and predicted from its left and right context. A document's score is
the sum of these log-probabilities. The model is trained on the whole corpus: network replicas train
in parallel on shards of masked windows (``lot``), and their weights are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    log,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from idcohort.llm.support.frames import checkpoint, digest, join_results
from idcohort.llm.support.hashing import mix_hashes
from idcohort.llm.support.tasks import (
    to_binary_array,
    map_texts,
    prepare_workers,
    find_run_bounds,
    to_text_buffer,
    iter_text_chunks,
    encode_utf8,
)
from idcohort.llm.vocabulary import Vocabulary, token_counts, hash_tokens
from idcohort.llm.window_network import WindowNetwork
from idcohort.operators.joins import salted_join

_LEARNING_RATE = 0.25
_TOKENS_PER_PACKET = 4096
_WINDOWS_PER_STEP = 1024

# Weights are shuffled in chunks; each task averages at most _FAN_IN replicas of a chunk.
_NUM_WEIGHT_CHUNKS = 16
_FAN_IN = 64
_WEIGHT_CHUNK_SCHEMA = "lot long, chunk long, windows long, weights binary"

# Pseudocount that gives tokens unseen in training a nonzero probability.
_UNSEEN_PSEUDOCOUNT = 0.1

# Log-probabilities are summed as integer multiples of this step so the sum is order-independent.
_LOG_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network that predicts token IDs, plus counts to distinguish rare tokens that share an ID.

    ``token_counts`` grows with the corpus, so it remains a DataFrame, valid until the application
    ends. It is excluded from the model sent to tasks and accessed through a shuffle join instead.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    token_counts: DataFrame | None = None

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that can represent every token ID."""
        return np.min_scalar_type(self.network.blank)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``tokens`` count, ``total`` network score and ``rare`` token hashes."""
        hashes, text_offsets = hash_tokens(texts)
        token_ids = self.vocabulary.numbers(hashes)
        windows, window_idx, text_idx = self._windows(token_ids, text_offsets)
        log_probs = np.empty(len(hashes))
        for start in range(0, len(hashes), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            log_probs[batch] = self.network.log_probabilities(
                windows[window_idx[batch]]
            )
        totals = np.bincount(text_idx, log_probs, len(texts)).astype(float)
        rare_idx = np.flatnonzero(token_ids == len(self.vocabulary.hashes))
        rare_hashes = pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, text_offsets), hashes[rare_idx]
        )
        fields = [np.diff(text_offsets), totals, rare_hashes]
        return pa.StructArray.from_arrays(fields, ["tokens", "total", "rare"])

    def masked_windows(self, texts: pa.Array, mask_share: float) -> pa.Array:
        """Sample ``mask_share`` of each text's tokens by hash and return packets of their windows."""
        hashes, text_offsets = hash_tokens(texts)
        windows, window_idx, text_idx = self._windows(
            self.vocabulary.numbers(hashes), text_offsets
        )
        positions = np.arange(len(hashes)) - text_offsets[text_idx]
        seeds = np.diff(np.concatenate([[0], np.cumsum(hashes)])[text_offsets])
        is_masked = (
            mix_hashes((seeds[text_idx] + positions).view(np.uint64))
            <= mask_share * 2.0**64
        )
        packet_offsets = find_run_bounds(
            text_idx[is_masked] << 32 | positions[is_masked] // _TOKENS_PER_PACKET
        )
        return to_binary_array(
            windows[window_idx[is_masked]], packet_offsets * windows[:1].nbytes
        )

    def _windows(
        self, token_ids: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a sliding-window view of padded texts, and each token's window and text index."""
        reach = self.network.reach
        text_idx = np.repeat(np.arange(len(text_offsets) - 1), np.diff(text_offsets))
        window_idx = np.arange(len(token_ids)) + reach * text_idx
        padded_size = len(token_ids) + reach * len(text_offsets) + 1
        padded_ids = np.full(padded_size, self.network.blank, self.number_type)
        padded_ids[window_idx + reach] = token_ids
        return sliding_window_view(padded_ids, 2 * reach + 1), window_idx, text_idx


def train_masked_model(
    docs: DataFrame,
    *,
    vocabulary_size: int = 32_768,
    reach: int = 2,
    width: int = 16,
    mask_share: float = 0.15,
    waves: int = 4,
    lot_windows: int = 400_000,
    seed: int = 0,
    text_col: str = "text",
) -> MaskedLanguageModel:
    """Count all tokens in the corpus, then train for one epoch, masking a fraction of each text.

    Args:
        vocabulary_size: Number of most frequent tokens that get their own ID. All other tokens
            share one ID, whose probability is split among them by their exact counts.
        reach: Number of context tokens on each side.
        width: Dimension of the embeddings and the hidden layer.
        mask_share: Fraction of each text's tokens to mask and predict during training.
        waves: Number of training rounds. Each uses different shards, then averages the replicas.
        lot_windows: Approximate windows per replica. The replica count grows with the corpus.

    Duplicate texts all contribute to the token counts but are deduplicated for training. Null and
    empty texts contribute nothing. The model depends only on the texts, not on their order or
    partitioning. Only the vocabulary and the network, whose sizes are bounded by these arguments,
    are collected to the driver.
    """
    sizes = vocabulary_size, reach, width, waves, lot_windows
    if min(sizes) < 1 or not 0 < mask_share <= 1:
        raise ValueError(
            "all sizes must be positive, and mask_share must lie in (0, 1]"
        )
    prepare_workers(docs.sparkSession)
    texts = docs.select(encode_utf8(text_col).alias("text"))
    corpus_counts = token_counts(texts)
    vocabulary = Vocabulary.most_frequent(corpus_counts, vocabulary_size)
    model = MaskedLanguageModel(
        vocabulary, WindowNetwork.untrained(vocabulary.counts, reach, width, seed)
    )

    def mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_chunk in (
            b["text"][rows] for b in batches for rows in iter_text_chunks(b["text"])
        ):
            yield pa.record_batch(
                {"packet": model.masked_windows(text_chunk, mask_share)}
            )

    num_replicas = (
        int(vocabulary.counts.sum() * mask_share) // (waves * lot_windows) + 1
    )
    shard_id = pmod(xxhash64("packet"), lit(waves * num_replicas))
    packets = (
        texts.mapInArrow(mask_batches, "packet binary")
        .distinct()
        .withColumn("turn", shard_id)
    )
    packets = checkpoint(packets.sortWithinPartitions("turn"), "windows")
    network = model.network
    for round_idx in range(waves):
        first_shard = round_idx * num_replicas
        round_packets = packets.filter(
            col("turn").between(first_shard, first_shard + num_replicas - 1)
        )
        round_packets = round_packets.select(
            (col("turn") - first_shard).alias("lot"), "packet"
        )
        replicas = _train_replicas(
            round_packets,
            network,
            model.number_type,
            _LEARNING_RATE * (1 - round_idx / waves),
        )
        network = _average_replicas(network, replicas, num_replicas)
    return replace(model, network=network, token_counts=corpus_counts)


def score_documents(
    docs: DataFrame, model: MaskedLanguageModel, text_col: str = "text"
) -> DataFrame:
    """Score every token of every text. Rare tokens are joined with their exact counts.

    Adds or replaces ``n_tokens``, ``pseudo_log_likelihood`` (the sum, in nats) and
    ``pseudo_perplexity`` (per token; lower is more similar to the corpus). A null, empty or blank
    text has no tokens, a sum of 0 and a null perplexity. Long texts are not truncated. Other
    columns pass through, duplicate rows get the same score, and empty input produces empty output.
    """

    def build_output_columns(score: Column) -> dict[str, Column]:
        return {
            "n_tokens": score["tokens"],
            "pseudo_log_likelihood": score["total"],
            "pseudo_perplexity": exp(-try_divide(score["total"], score["tokens"])),
        }

    text_key = digest(text_col)
    score_fn = replace(model, token_counts=None).score
    score_schema = "tokens long, total double, rare array<long>"
    score = map_texts(docs.sparkSession, score_fn, encode_utf8(text_col), score_schema)
    scored = docs.select(text_key.alias("key"), score.alias("score")).select(
        "key", "score.*"
    )
    scored = checkpoint(scored.dropDuplicates(["key"]), "network-scores")
    total = (col("total") + coalesce("shares", lit(0))).alias("total")
    scores = scored.join(
        _sum_rare_token_log_probs(scored, model), "key", "left"
    ).select("key", "tokens", total)
    return join_results(
        docs, text_key, checkpoint(scores, "scores"), build_output_columns, salted_join
    )


def _sum_rare_token_log_probs(
    scored: DataFrame, model: MaskedLanguageModel
) -> DataFrame:
    """Sum the log-probabilities of ``rare`` tokens per ``key``, normalized over all rare tokens."""
    rare_tokens = scored.select("key", explode("rare").alias("token"))
    probability = coalesce("count", lit(_UNSEEN_PSEUDOCOUNT)) / int(
        model.vocabulary.counts[-1]
    )
    quantized_log_prob = rint(log(probability) / _LOG_QUANTIZATION_STEP).cast("long")
    with_counts = salted_join(rare_tokens, model.token_counts, ["token"], "left")
    return with_counts.groupBy("key").agg(
        (F.sum(quantized_log_prob) * _LOG_QUANTIZATION_STEP).alias("shares")
    )


def _train_replicas(
    packets: DataFrame,
    network: WindowNetwork,
    token_dtype: np.dtype,
    learning_rate: float,
) -> DataFrame:
    """Train one network replica per shard (``lot``) and return its weights in chunks."""

    def train_replica(shard: pa.Table) -> pa.Table:
        data, _ = to_text_buffer(shard.sort_by("packet")["packet"].combine_chunks())
        windows = data.view(token_dtype).reshape(-1, 2 * network.reach + 1)
        shuffled = windows[
            np.random.default_rng(len(windows)).permutation(len(windows))
        ]
        chunks = np.array_split(
            network.trained(shuffled, learning_rate).weights, _NUM_WEIGHT_CHUNKS
        )
        metadata = {"lot": shard["lot"][0].as_py(), "windows": len(windows)}
        return pa.Table.from_pylist(
            [
                {**metadata, "chunk": i, "weights": chunk.tobytes()}
                for i, chunk in enumerate(chunks)
            ]
        )

    return packets.groupBy("lot").applyInArrow(train_replica, _WEIGHT_CHUNK_SCHEMA)


def _average_replicas(
    network: WindowNetwork, replicas: DataFrame, num_replicas: int
) -> WindowNetwork:
    """Average the replicas by tree aggregation, weighting each by its training window count."""

    def average_chunks(group: pa.Table) -> pa.Table:
        group = group.sort_by("origin")
        window_counts = group["windows"].to_numpy()
        data, _ = to_text_buffer(group["weights"].combine_chunks())
        chunks = data.view(np.float32).reshape(len(group), len(data) // 4 // len(group))
        mean = np.average(chunks, axis=0, weights=window_counts).astype(np.float32)
        merged = group.select(["lot", "chunk"])[:1].append_column(
            "windows", [[window_counts.sum()]]
        )
        return merged.append_column("weights", [[mean.tobytes()]])

    while num_replicas > 1:
        regroup_cols = {"origin": col("lot"), "lot": floor(col("lot") / _FAN_IN)}
        groups = replicas.withColumns(regroup_cols).groupBy("lot", "chunk")
        replicas = groups.applyInArrow(average_chunks, _WEIGHT_CHUNK_SCHEMA)
        num_replicas = -(-num_replicas // _FAN_IN)
    chunks = sorted(replicas.select("chunk", "weights").collect())
    if not chunks:
        return network
    weights = np.frombuffer(b"".join(chunk.weights for chunk in chunks), np.float32)
    return replace(network, weights=weights.reshape(network.weights.shape))
