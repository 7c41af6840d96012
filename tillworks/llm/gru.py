"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Windows are the columns of an integer array, so one numpy call advances thousands of them by one timestep. Gates
and states use the softsign activation, x / (1 + |x|), which is much cheaper than tanh on a CPU.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PAD = 256
RESET, UPDATE, CANDIDATE = range(3)
CLOSED_GATE_LOGIT = -1e9
LEARNING_RATE = 0.05
MAX_GRADIENT_NORM = 1.0
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

# The forward network reads a window from its first byte, the backward one from its last.
DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """All model parameters, or their gradients."""

    inputs: np.ndarray  # direction, gate, byte or PAD, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class _StepCache(NamedTuple):
    """Activations from one timestep, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def init_weights(n_units: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. ``PAD`` pins the update gate to zero, so it changes no state and gets no gradient."""
    inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, n_units))
    inputs[:, UPDATE] -= 1
    inputs[:, UPDATE, PAD] = CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (2, 3, n_units, n_units))
    outputs = rng.normal(0, 1 / np.sqrt(n_units), (2, n_classes, n_units))
    return Weights(
        *(
            values.astype(np.float32)
            for values in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        )
    )


def _softsign_in_place(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _states(
    inputs: np.ndarray,
    recurrent: np.ndarray,
    windows: np.ndarray,
    cache: list[_StepCache] | None,
) -> np.ndarray:
    """Return one direction's hidden state after each byte. ``cache``, if given, collects activations for backprop."""
    states = np.empty((*windows.shape, inputs.shape[-1]), inputs.dtype)
    state = np.zeros_like(states[0])
    for t, symbols in enumerate(windows):
        input_proj = inputs.take(symbols, axis=1)
        hidden_proj = state @ recurrent
        gates = input_proj[:CANDIDATE]
        candidate = input_proj[CANDIDATE]
        gates += hidden_proj[:CANDIDATE]
        _softsign_in_place(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[RESET] * hidden_proj[CANDIDATE]
        _softsign_in_place(candidate)
        if cache is not None:
            cache.append(_StepCache(state, gates, hidden_proj[CANDIDATE], candidate))
        state = np.add(state, gates[UPDATE] * (candidate - state), out=states[t])
    return states


def _forward(
    weights: Weights, windows: np.ndarray, caches: tuple = (None, None)
) -> tuple[np.ndarray, list[np.ndarray]]:
    states = [
        _states(
            weights.inputs[direction],
            weights.recurrent[direction],
            windows[order],
            caches[direction],
        )[order]
        for direction, order in enumerate(DIRECTIONS)
    ]
    scores = weights.outputs[0] @ states[0].mT
    scores += weights.outputs[1] @ states[1].mT
    scores += weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores, states


def predict_proba(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities indexed by (timestep, class, window). Padded positions are all zero."""
    return _forward(weights, windows)[0]


def _backprop_through_time(
    recurrent: np.ndarray,
    windows: np.ndarray,
    cache: list[_StepCache],
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's input and recurrent weight gradients, given each hidden state's direct loss gradient."""
    prev_states, gates, hidden_proj, candidate = (
        np.stack(values) for values in zip(*cache)
    )
    reset, update = gates[:, RESET], gates[:, UPDATE]
    activation_derivs = 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
    d_candidate = update * (1 - np.abs(candidate)) ** 2
    d_gates = [
        d_candidate * hidden_proj * activation_derivs[:, RESET],
        (candidate - prev_states) * activation_derivs[:, UPDATE],
    ]
    d_input_proj, d_hidden_proj = (
        np.stack([*d_gates, term], 1) for term in (d_candidate, d_candidate * reset)
    )

    grad_total = np.empty_like(grad_states)
    grad_next = 0
    for t in reversed(range(len(windows))):
        grad_total[t] = grad_states[t] + grad_next
        grad_next = grad_total[t] * (1 - update[t]) + (
            (grad_total[t] * d_hidden_proj[t]) @ recurrent.mT
        ).sum(axis=0)

    grad_inputs = np.zeros((PAD + 1, 3, prev_states.shape[-1]), prev_states.dtype)
    order = np.argsort(windows.ravel(), kind="stable")
    symbols, group_starts = np.unique(windows.ravel()[order], return_index=True)
    grad_by_position = (
        (grad_total[:, None] * d_input_proj).swapaxes(1, 2).reshape(windows.size, 3, -1)
    )
    grad_inputs[symbols] = np.add.reduceat(grad_by_position[order], group_starts)
    return grad_inputs.swapaxes(0, 1), (
        prev_states.mT[:, None] @ (grad_total[:, None] * d_hidden_proj)
    ).sum(axis=0)


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradients of the mean per-byte cross-entropy, using each window's label for all of its bytes."""
    caches, is_byte = ([], []), windows != PAD
    grad_logits, states = _forward(weights, windows, caches)
    grad_logits[:, labels, np.arange(len(labels))] -= is_byte
    grad_logits /= np.count_nonzero(is_byte)
    direction_grads = []
    for direction, order in enumerate(DIRECTIONS):
        grad_states = grad_logits.mT @ weights.outputs[direction]
        cell_grads = _backprop_through_time(
            weights.recurrent[direction],
            windows[order],
            caches[direction],
            grad_states[order],
        )
        direction_grads.append(
            (*cell_grads, (grad_logits @ states[direction]).sum(axis=0))
        )
    return Weights(
        *map(np.stack, zip(*direction_grads)), grad_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    weights: Weights,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015), gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        grads = compute_gradients(weights, *next_batch())
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - SQUARE_DECAY**step) ** 0.5
            / (1 - MEAN_DECAY**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad *= MAX_GRADIENT_NORM / max(grad_norm, MAX_GRADIENT_NORM)
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
