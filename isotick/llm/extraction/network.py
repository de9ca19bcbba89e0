"""A bidirectional LSTM in NumPy that classifies each block of a page as main text or boilerplate.

Pages are not padded. Timestep ``t`` processes the ``t``-th block from the start and from the end of
every page that is long enough, so arrays have a leading axis for the two directions.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from isotick.llm.extraction.features import (
    N_NUMERIC_FEATURES,
    PATH_BUCKETS,
    WORD_BUCKETS,
    Features,
    concat_features,
)

PATH_WIDTH, WORD_WIDTH, STATE_WIDTH = 12, 4, 24
# Added to the word count when averaging embeddings, to down-weight blocks of only a few words.
WORD_DAMPING = 8
BATCH_PAGES = 24
LEARNING_RATE = 0.015


class Weights(NamedTuple):
    paths: np.ndarray
    words: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one forward timestep, cached for the backward pass."""

    blocks: np.ndarray
    state_before: np.ndarray
    cell_before: np.ndarray
    gates: np.ndarray
    squashed_cell: np.ndarray


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize weights. Embeddings start at zero, so unseen names and words contribute nothing."""
    n_inputs = PATH_WIDTH + WORD_WIDTH + N_NUMERIC_FEATURES + 1
    arrays = (
        np.zeros((PATH_BUCKETS, PATH_WIDTH)),
        np.zeros((WORD_BUCKETS, WORD_WIDTH)),
        rng.normal(0, 0.3, (2, n_inputs, 4 * STATE_WIDTH)),
        rng.normal(0, 0.15, (2, STATE_WIDTH, 4 * STATE_WIDTH)),
        rng.normal(0, 0.5, (2, STATE_WIDTH, 1)),
    )
    return Weights(*(array.astype(np.float32) for array in arrays))


def predict_logits(weights: Weights, features: Features) -> np.ndarray:
    """Return one logit per block; a positive value predicts main text."""
    states = _compute_hidden_states(
        weights, _embed(weights, features), features.page_blocks
    )
    return (states @ weights.output).sum(axis=(0, 2))


def _embed(weights: Weights, features: Features) -> np.ndarray:
    """Build the input vector of each block.

    Concatenates the summed path embeddings, the damped mean of the word embeddings, the numeric
    features and a constant 1 for the bias.
    """

    def sum_embeddings(
        table: np.ndarray, indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(table.take(indices, axis=0), np.cumsum(counts) - counts)

    paths = sum_embeddings(weights.paths, features.paths, features.path_counts)
    words = sum_embeddings(weights.words, features.words, features.word_counts)
    words /= features.word_counts[:, None] + WORD_DAMPING
    return np.hstack([paths, words, features.measures, np.ones_like(words[:, :1])])


def _iter_timestep_indices(page_blocks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the block indices of each timestep, shaped (direction, page), longest pages first."""
    order = np.argsort(-page_blocks, kind="stable")
    lengths = page_blocks[order]
    ends = np.cumsum(page_blocks)[order]
    starts = np.stack([ends - lengths, ends - 1])
    directions = np.array([[1], [-1]])
    for step, n_pages in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        yield starts[:, :n_pages] + step * directions


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [gates[..., i * STATE_WIDTH : (i + 1) * STATE_WIDTH] for i in range(4)]


def _compute_hidden_states(
    weights: Weights,
    inputs: np.ndarray,
    page_blocks: np.ndarray,
    cache: list[_StepCache] | None = None,
) -> np.ndarray:
    """Run the forward pass and return the hidden state for each direction and block."""
    states = np.empty((2, len(inputs), STATE_WIDTH), inputs.dtype)
    state = cell = np.zeros((2, len(page_blocks), STATE_WIDTH), inputs.dtype)
    for blocks in _iter_timestep_indices(page_blocks):
        prev_state = state[:, : blocks.shape[1]]
        prev_cell = cell[:, : blocks.shape[1]]
        gates = _sigmoid(
            inputs[blocks] @ weights.inputs + prev_state @ weights.recurrent
        )
        input_gate, forget_gate, output_gate, cell_gate = _split_gates(gates)
        cell = forget_gate * prev_cell + input_gate * (2 * cell_gate - 1)
        tanh_cell = np.tanh(cell)
        states[[[0], [1]], blocks] = state = output_gate * tanh_cell
        if cache is not None:
            cache.append(_StepCache(blocks, prev_state, prev_cell, gates, tanh_cell))
    return states


def compute_gradients(
    weights: Weights, features: Features, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    inputs, cache = _embed(weights, features), []
    states = _compute_hidden_states(weights, inputs, features.page_blocks, cache)
    d_logits = (_sigmoid((states @ weights.output).sum(axis=(0, 2))) - labels) / len(
        labels
    )

    d_gates = np.empty((2, len(inputs), 4 * STATE_WIDTH), inputs.dtype)
    prev_states = np.empty_like(states)
    d_state, d_cell = np.zeros(
        (2, 2, len(features.page_blocks), STATE_WIDTH), inputs.dtype
    )
    for step in reversed(cache):
        active = np.s_[:, : step.blocks.shape[1]]
        input_gate, forget_gate, output_gate, cell_gate = _split_gates(step.gates)
        d_state_t = d_state[active] + d_logits[step.blocks, None] * weights.output.mT
        d_cell_t = d_cell[active] + d_state_t * output_gate * (
            1 - step.squashed_cell**2
        )
        d_activations = (
            d_cell_t * (2 * cell_gate - 1),
            d_cell_t * step.cell_before,
            d_state_t * step.squashed_cell,
            d_cell_t * 2 * input_gate,
        )
        d_gates_t = (
            np.concatenate(d_activations, axis=2) * step.gates * (1 - step.gates)
        )
        d_gates[[[0], [1]], step.blocks] = d_gates_t
        prev_states[[[0], [1]], step.blocks] = step.state_before
        d_state[active], d_cell[active] = (
            d_gates_t @ weights.recurrent.mT,
            d_cell_t * forget_gate,
        )

    d_inputs = (d_gates @ weights.inputs.mT).sum(axis=0)
    d_paths, d_words, _ = np.split(
        d_inputs, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH], axis=1
    )
    d_words = d_words / (features.word_counts[:, None] + WORD_DAMPING)
    return Weights(
        _scatter_add(d_paths, features.paths, features.path_counts, PATH_BUCKETS),
        _scatter_add(d_words, features.words, features.word_counts, WORD_BUCKETS),
        inputs.T @ d_gates,
        prev_states.mT @ d_gates,
        states.mT @ d_logits[:, None],
    )


def _scatter_add(
    block_grads: np.ndarray, indices: np.ndarray, counts: np.ndarray, n_rows: int
) -> np.ndarray:
    columns = [
        np.bincount(indices, np.repeat(column, counts), n_rows)
        for column in block_grads.T
    ]
    return np.array(columns, block_grads.dtype).T


def fit(
    examples: Sequence[tuple[Features, np.ndarray]], steps: int, seed: int = 0
) -> Weights:
    """Train with Adam on pages and their block labels, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(0, len(examples), BATCH_PAGES)
        pages, labels = zip(*(examples[i] for i in batch_indices))
        batch = concat_features(pages)
        grads = compute_gradients(weights, batch, np.concatenate(labels))
        lr = LEARNING_RATE * min(1, 2 * (1 - step / steps)) * (1 - 0.99**step) ** 0.5
        update_rows = np.unique(batch.paths), np.unique(batch.words), ..., ..., ...
        for param, grad, m, v, rows in zip(
            weights, grads, first_moments, second_moments, update_rows
        ):
            m[rows] = 0.9 * m[rows] + 0.1 * grad[rows]
            v[rows] = 0.99 * v[rows] + 0.01 * grad[rows] ** 2
            param[rows] -= lr * m[rows] / (1 - 0.9**step) / (np.sqrt(v[rows]) + 1e-6)
    return weights
