"""A NumPy network that predicts the middle token of a window from its left and right context.

The context embeddings are concatenated and fed through a tanh layer. The output is a hierarchical
softmax (Morin and Bengio, 2005) over a Huffman tree: a token's probability is the product of about
a dozen binary branch probabilities, and the probabilities of all tokens sum to one.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from idcohort.llm.support.tasks import concat_ranges

_SMALLEST_BATCH, _LARGEST_BATCH = 32, 1024
_TARGET_STEPS = 256

# Floor each branch probability at about e^-20 to keep the product along a path finite.
_MIN_MARGIN = -20


@dataclass(frozen=True)
class TokenTree:
    """Flattened tree paths for the hierarchical softmax.

    The path of token ``i`` spans ``depths[i]`` entries of ``nodes`` and ``turns`` (-1 for left, 1
    for right), starting at offset ``firsts[i]``.
    """

    firsts: np.ndarray
    depths: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    prior_log_odds: np.ndarray

    @classmethod
    def huffman(cls, counts: np.ndarray) -> TokenTree:
        """Build a Huffman tree, which minimises expected path length. Counts must be positive."""
        size = len(counts)
        parents = np.full(2 * size - 1, -1)
        signs = np.zeros(2 * size - 1, np.float32)
        heap = sorted(zip(counts.tolist(), range(size)))
        log_odds = np.zeros(size - 1)
        for node in range(size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left], parents[right], signs[left], signs[right] = node, node, -1, 1
            log_odds[node] = np.log(right_count / left_count)
            heapq.heappush(heap, (left_count + right_count, size + node))
        ancestors = [np.arange(size)]
        while (parent_ids := parents[ancestors[-1]]).max() >= 0:
            ancestors.append(
                np.where(parent_ids >= 0, size + parent_ids, ancestors[-1])
            )
        paths = np.stack(ancestors, axis=1)
        has_parent = parents[paths] >= 0
        depths = has_parent.sum(axis=1)
        paths = paths[has_parent]
        return cls(
            np.cumsum(depths) - depths, depths, parents[paths], signs[paths], log_odds
        )


@dataclass(frozen=True)
class WindowNetwork:
    """A masked token model with ``reach`` context tokens per side and padding ID ``blank``.

    ``weights`` stacks the embeddings, the hidden layer and the tree node weights as rows of one
    matrix. The last hidden unit is fixed at 1, so each node's last weight acts as its bias.
    """

    tree: TokenTree
    reach: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context_radius: int, dim: int, seed: int
    ) -> WindowNetwork:
        """Initialise a network to predict the unigram distribution of ``counts`` in any context."""
        tree = TokenTree.huffman(counts)
        rng = np.random.default_rng(seed)
        input_dim = 2 * context_radius * dim
        node_weights = np.zeros((len(counts) - 1, dim))
        node_weights[:, -1] = tree.prior_log_odds
        embeddings = rng.normal(0, 0.1, (len(counts) + 1, dim))
        layers = [
            embeddings,
            rng.normal(0, input_dim**-0.5, (input_dim, dim)),
            node_weights,
        ]
        return cls(tree, context_radius, np.concatenate(layers).astype(np.float32))

    @property
    def blank(self) -> int:
        """The padding ID for positions outside a text, one past the last token ID."""
        return len(self.tree.depths)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the middle token's conditional log-probability for each window of token IDs."""
        *_, margins, offsets = self._forward(windows)
        if not len(margins):
            return np.zeros(len(windows))
        inverse_probs = 1 + np.exp(-np.maximum(margins, _MIN_MARGIN))
        return -np.log(np.multiply.reduceat(inverse_probs, offsets, dtype=float))

    def trained(self, windows: np.ndarray, learning_rate: float) -> WindowNetwork:
        """Return a copy trained on ``windows`` for one epoch of row-wise Adagrad."""
        network = replace(self, weights=self.weights.copy())
        accumulator = np.ones(len(self.weights), np.float32)
        batch_size = int(
            np.clip(len(windows) // _TARGET_STEPS, _SMALLEST_BATCH, _LARGEST_BATCH)
        )
        for start in range(0, len(windows), batch_size):
            rows, gradient = network.gradient(windows[start : start + batch_size])
            accumulator[rows] += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            network.weights[rows] += (
                gradient * (learning_rate / np.sqrt(accumulator[rows]))[:, None]
            )
        return network

    def gradient(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse log-likelihood gradient as row indices into ``weights`` and values."""
        context, inputs, hidden, nodes, signs, margins, offsets = self._forward(windows)
        dim = self.weights.shape[1]
        hidden_rows = self._hidden_rows
        grad_logits = (signs * (1 - np.tanh(margins / 2)) / 2)[:, None]
        grad_nodes = grad_logits * np.repeat(
            hidden, np.diff(offsets, append=len(nodes)), axis=0
        )
        grad_hidden = np.add.reduceat(
            grad_logits * self.weights.take(nodes, 0), offsets
        ) * (1 - hidden**2)
        grad_inputs = (grad_hidden @ self.weights[hidden_rows].T).reshape(-1, dim)

        rows = np.concatenate(
            [context.ravel(), np.arange(hidden_rows.start, hidden_rows.stop), nodes]
        )
        grads = np.concatenate([grad_inputs, inputs.T @ grad_hidden, grad_nodes])
        codes, unique_rows = pd.factorize(rows)
        grad_sums = np.bincount(
            (codes[:, None] * dim + np.arange(dim)).ravel(), grads.ravel()
        )
        return unique_rows, grad_sums.reshape(-1, dim).astype(np.float32)

    @property
    def _hidden_rows(self) -> slice:
        return slice(
            self.blank + 1, self.blank + 1 + 2 * self.reach * self.weights.shape[1]
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        context = np.delete(windows, self.reach, axis=1)
        targets = windows[:, self.reach]
        inputs = self.weights.take(context, 0).reshape(len(windows), -1)
        hidden = np.tanh(inputs @ self.weights[self._hidden_rows])
        hidden[:, -1] = 1
        depths = self.tree.depths.take(targets)
        path_indices = concat_ranges(self.tree.firsts.take(targets), depths)
        nodes = self.tree.nodes.take(path_indices) + self._hidden_rows.stop
        signs = self.tree.turns.take(path_indices)
        logits = np.einsum(
            "ij,ij->i", np.repeat(hidden, depths, 0), self.weights.take(nodes, 0)
        )
        return (
            context,
            inputs,
            hidden,
            nodes,
            signs,
            signs * logits,
            np.cumsum(depths) - depths,
        )
