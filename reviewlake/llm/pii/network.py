"""Training and inference for a small character-level BiLSTM-CRF in NumPy.

The model processes every character of a corpus, so it is optimized for speed: gates and cells use clipped
linear activations instead of sigmoids, both directions run in one matrix multiplication, and windows are
batched along the last axis. Characters and tags have shape (position, window).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from reviewlake.llm.pii import crf

ALPHABET_SIZE = 128
_HIDDEN_SIZE = 10
_EMBEDDING_DIM = 5

_LEARNING_RATE = 0.02
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class Weights(NamedTuple):
    """Model parameters. Arrays with a leading axis of size two have one entry per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    """Inputs and activations for one time step in both directions. `inputs` is [previous hidden, embedding, 1]."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def initialize_weights(tag_count: int, rng: np.random.Generator) -> Weights:
    """Return small random weights, with the gates half open and the output biased toward the outside tag."""
    gates = rng.normal(0, 0.08, (2, 4, _HIDDEN_SIZE, _HIDDEN_SIZE + _EMBEDDING_DIM + 1))
    gates[:, 3] *= 3
    gates[:, :3, :, -1] = 0.55
    weights = Weights(
        embedding=rng.normal(0, 0.7, (_EMBEDDING_DIM, ALPHABET_SIZE)),
        gates=gates.reshape(2, 4 * _HIDDEN_SIZE, -1),
        output=rng.normal(0, 0.3, (2, tag_count, _HIDDEN_SIZE)),
        output_bias=2.0 * (np.arange(tag_count) == crf.OUTSIDE_TAG)[:, None],
        transitions=np.zeros((tag_count, tag_count)),
    )
    return Weights(*(param.astype(np.float32) for param in weights))


def predict(weights: Weights, characters: np.ndarray) -> np.ndarray:
    """Return the most likely tags for each window."""
    return crf.decode_tags(
        _compute_emission_scores(
            weights, characters, _iter_lstm_steps(weights, characters)
        ),
        weights.transitions,
    )


def fit(
    weights: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray]], num_steps: int
) -> Weights:
    """Run one Adam step per (characters, tags) batch, decaying the learning rate to zero."""
    weights = Weights(*map(np.copy, weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (characters, tags) in zip(range(1, num_steps + 1), batches, strict=False):
        _, gradients = compute_loss_and_gradients(weights, characters, tags)
        # Normalize by the global norm so a single exploding gradient cannot destabilize training.
        grad_norm = (
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)) + 1e-12
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / num_steps))
        learning_rate *= np.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient / grad_norm - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (
                np.square(gradient / grad_norm) - second_moment
            )
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def compute_loss_and_gradients(
    weights: Weights, characters: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of the tags and its gradients, using backpropagation through time."""
    steps = list(_iter_lstm_steps(weights, characters))
    scores = _compute_emission_scores(weights, characters, steps)
    loss, grad_scores, grad_transitions = crf.compute_nll_and_gradients(
        scores, weights.transitions, tags
    )
    grad_scores = _stack_bidirectional(grad_scores.astype(scores.dtype))
    grad_hiddens = weights.output.mT @ grad_scores

    grad_gates = np.empty((len(steps), *steps[0].gates.shape), scores.dtype)
    grad_inputs = []
    grad_recurrent = grad_cell = 0
    for step, grad_hidden, grad_gate in zip(
        reversed(steps), grad_hiddens[::-1], grad_gates[::-1], strict=True
    ):
        input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
        grad_hidden = grad_hidden + grad_recurrent
        grad_cell = (grad_cell + grad_hidden * output_gate) * (np.abs(step.cell) < 1)
        grad_parts = (
            grad_cell * candidate,
            grad_cell * step.cell_before,
            grad_hidden * step.cell,
            grad_cell * input_gate,
        )
        np.concatenate(grad_parts, axis=1, out=grad_gate)
        grad_gate *= (np.abs(step.gates) < 1) & (step.gates != 0)
        grad_inputs.append(weights.gates.mT @ grad_gate)
        grad_recurrent = grad_inputs[-1][:, :_HIDDEN_SIZE]
        grad_cell = grad_cell * forget_gate

    grad_embeddings = np.stack(grad_inputs[::-1])[:, :, _HIDDEN_SIZE:-1].transpose(
        2, 0, 1, 3
    )
    char_ids = _stack_bidirectional(characters).ravel()
    return loss, Weights(
        embedding=np.stack(
            [
                np.bincount(char_ids, grad_row.ravel(), ALPHABET_SIZE)
                for grad_row in grad_embeddings
            ]
        ),
        gates=(grad_gates @ np.stack([step.inputs for step in steps]).mT).sum(axis=0),
        output=(grad_scores @ np.stack([step.hidden for step in steps]).mT).sum(axis=0),
        output_bias=grad_scores[:, 0].sum(axis=(0, 2))[:, None],
        transitions=grad_transitions,
    )


def _iter_lstm_steps(weights: Weights, characters: np.ndarray) -> Iterator[_LstmStep]:
    hidden = cell = np.zeros(
        (2, _HIDDEN_SIZE, characters.shape[1]), weights.gates.dtype
    )
    embedding = np.vstack(
        [weights.embedding, np.ones_like(weights.embedding[:1])]
    ).T.copy()
    for char_ids in _stack_bidirectional(characters):
        inputs = np.concatenate([hidden, embedding.take(char_ids, axis=0).mT], axis=1)
        gates = weights.gates @ inputs
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        gates[:, : 3 * _HIDDEN_SIZE].clip(0, 1, out=gates[:, : 3 * _HIDDEN_SIZE])
        candidate.clip(-1, 1, out=candidate)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        hidden = output_gate * cell.clip(-1, 1, out=cell)
        yield _LstmStep(inputs, gates, prev_cell, cell, hidden)


def _compute_emission_scores(
    weights: Weights, characters: np.ndarray, steps: Iterable[_LstmStep]
) -> np.ndarray:
    seq_len, num_windows = characters.shape
    scores = np.empty(
        (seq_len, len(weights.transitions), num_windows), weights.gates.dtype
    )
    scores[:] = weights.output_bias
    for t, step in enumerate(steps):
        forward, backward = weights.output @ step.hidden
        scores[t] += forward
        scores[seq_len - 1 - t] += backward
    return scores


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, _HIDDEN_SIZE, -1).swapaxes(0, 1)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
