"""A bidirectional GRU that classifies every byte of a stream.

Gates use hard sigmoid and candidates use softsign. Here they train as well as sigmoid and tanh at
a fraction of the cost, which matters because every byte of the corpus passes through them twice.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Separator token between texts. It resets the hidden state, so no text influences another.
SEPARATOR = 256

# Inference splits the stream into batched sequences. Each warms up on bytes from its neighbours.
SEQUENCE_BYTES = 512
WARM_UP_BYTES = 32
INFERENCE_BATCH_SIZE = 512

# Backpropagation through time: batch size, sequence length in bytes, and Adam hyperparameters.
TRAIN_BATCH_SIZE = 96
BPTT_STEPS = 48
LEARNING_RATE = 0.03
MOMENTUM, SQUARED_MOMENTUM = 0.9, 0.99

_UPDATE, _RESET, _CANDIDATE = range(3)
_GATE_SATURATION = 1e4


class Direction(NamedTuple):
    """Weights for one GRU direction. `inputs` and `recurrent` hold one matrix per gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Direction":
        """Initialize small random weights, with update gate biases spanning several timescales."""
        inputs = rng.normal(0, 0.05, (3, SEPARATOR + 1, hidden_size))
        inputs[_UPDATE] += np.linspace(0.1, 0.8, hidden_size)
        inputs[_RESET] += 0.7
        inputs[:, SEPARATOR] = [[_GATE_SATURATION], [-_GATE_SATURATION], [0]]
        recurrent = rng.normal(
            0, 0.3 / np.sqrt(hidden_size), (3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (hidden_size, num_classes))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def steps(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the hidden states, gate activations and recurrent terms for each time step."""
        states = np.zeros((tokens.shape[1], len(self.outputs)), self.inputs.dtype)
        for step_tokens in tokens:
            gates = self.inputs.take(step_tokens, axis=1)
            recurrent_terms = states @ self.recurrent
            update, reset, candidate = gates
            gates[:_CANDIDATE] += recurrent_terms[:_CANDIDATE]
            gates[:_CANDIDATE].clip(0, 1, out=gates[:_CANDIDATE])
            candidate += reset * recurrent_terms[_CANDIDATE]
            candidate /= np.abs(candidate) + 1
            states = states + update * (candidate - states)
            yield states, gates, recurrent_terms

    def gradients(
        self,
        tokens: np.ndarray,
        steps: list[tuple[np.ndarray, ...]],
        grad_logits: np.ndarray,
    ) -> "Direction":
        """Compute weight gradients from the logit gradients by backpropagation through time."""
        states, gates, recurrent_terms = (np.stack(values) for values in zip(*steps))
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset, candidate = gates.swapaxes(0, 1)

        # Local derivatives of each new state with respect to its three gate pre-activations.
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_update = (candidate - prev_states) * ((update > 0) & (update < 1))
        d_reset = (
            d_candidate * recurrent_terms[:, _CANDIDATE] * ((reset > 0) & (reset < 1))
        )
        d_input = np.stack([d_update, d_reset, d_candidate])
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset])

        grad_states = grad_logits @ self.outputs.T
        recurrent_t = self.recurrent.swapaxes(1, 2).copy()
        for step in range(len(tokens) - 1, 0, -1):
            grad_via_gates = (
                (d_recurrent[:, step] * grad_states[step]) @ recurrent_t
            ).sum(axis=0)
            grad_states[step - 1] += (
                grad_states[step] * (1 - update[step]) + grad_via_gates
            )

        def flatten_steps(values):
            return values.reshape(*values.shape[:-3], -1, values.shape[-1])

        unique_tokens, token_indices = np.unique(tokens.ravel(), return_inverse=True)
        one_hot = (token_indices == np.arange(len(unique_tokens))[:, None]).astype(
            states.dtype
        )
        grad_inputs = np.zeros_like(self.inputs)
        grad_inputs[:, unique_tokens] = one_hot @ flatten_steps(d_input * grad_states)
        grad_inputs[:, SEPARATOR] = 0
        grad_recurrent = flatten_steps(prev_states).T @ flatten_steps(
            d_recurrent * grad_states
        )
        return Direction(
            grad_inputs,
            grad_recurrent,
            flatten_steps(states).T @ flatten_steps(grad_logits),
        )


class Network(NamedTuple):
    """A bidirectional GRU that sums the forward and backward logits."""

    forward: Direction
    backward: Direction

    def label(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        """Yield probabilities of shape (class, position) for consecutive chunks of the stream."""
        width = SEQUENCE_BYTES + 2 * WARM_UP_BYTES
        padded = np.pad(stream, (WARM_UP_BYTES, width), constant_values=SEPARATOR)
        sequences = sliding_window_view(padded, width)[: len(stream) : SEQUENCE_BYTES]
        for start in range(0, len(sequences), INFERENCE_BATCH_SIZE):
            tokens = sequences[start : start + INFERENCE_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            fwd_logits = _compute_direction_logits(self.forward, tokens)
            logits = (
                fwd_logits
                + _compute_direction_logits(self.backward, tokens[::-1])[::-1]
            )
            stream_logits = logits.transpose(2, 1, 0).reshape(logits.shape[2], -1)
            yield _softmax(
                stream_logits[:, : len(stream) - start * SEQUENCE_BYTES], axis=0
            )

    def loss_and_gradients(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean cross-entropy loss and its gradients for inputs of shape (time, batch)."""
        fwd_steps = list(self.forward.steps(tokens))
        bwd_steps = list(self.backward.steps(tokens[::-1]))
        logits = np.stack([step[0] for step in fwd_steps]) @ self.forward.outputs
        logits += (
            np.stack([step[0] for step in bwd_steps[::-1]]) @ self.backward.outputs
        )
        probabilities = _softmax(logits, axis=2)
        one_hot = labels[..., None] == np.arange(logits.shape[2])
        grad_logits = (probabilities - one_hot) / labels.size
        return -np.log(probabilities[one_hot] + 1e-30).mean(), Network(
            self.forward.gradients(tokens, fwd_steps, grad_logits),
            self.backward.gradients(tokens[::-1], bwd_steps, grad_logits[::-1]),
        )


def train(
    stream: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    hidden_size: int,
    num_steps: int,
    seed: int = 0,
) -> Network:
    """Train a network on a stream with one label per token. Deterministic for a given seed.

    About half of the training sequences splice together two random segments of the stream, so the
    network learns to handle class transitions within a text.
    """
    rng = np.random.default_rng(seed)
    network = Network(
        *(Direction.untrained(hidden_size, num_classes, rng) for _ in range(2))
    )
    weights = [*network.forward, *network.backward]
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in range(2)
    )
    offsets = np.arange(BPTT_STEPS)[:, None]
    for step in range(1, num_steps + 1):
        head_starts, tail_starts = rng.integers(len(stream), size=(2, TRAIN_BATCH_SIZE))
        splice_points = rng.integers(2 * BPTT_STEPS, size=TRAIN_BATCH_SIZE)
        positions = (
            np.where(offsets < splice_points, head_starts, tail_starts) + offsets
        ) % len(stream)
        _, grads = network.loss_and_gradients(
            stream[positions].astype(np.intp), labels[positions]
        )
        step_size = LEARNING_RATE * min(1.0, 2 * (num_steps - step + 1) / num_steps)
        step_size *= (1 - SQUARED_MOMENTUM**step) ** 0.5 / (1 - MOMENTUM**step)
        for i, grad in enumerate([*grads.forward, *grads.backward]):
            first_moments[i] += (1 - MOMENTUM) * (grad - first_moments[i])
            second_moments[i] += (1 - SQUARED_MOMENTUM) * (grad**2 - second_moments[i])
            weights[i] -= (
                step_size * first_moments[i] / (np.sqrt(second_moments[i]) + 1e-6)
            )
    return network


def _compute_direction_logits(direction: Direction, tokens: np.ndarray) -> np.ndarray:
    """Return one direction's logits of shape (time, batch, class), excluding the warm-up bytes."""
    steps = direction.steps(tokens[:-WARM_UP_BYTES])
    return np.stack(
        [states @ direction.outputs for states, _, _ in steps][WARM_UP_BYTES:]
    )


def _softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)
