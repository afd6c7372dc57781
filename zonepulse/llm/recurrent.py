"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs are equal-length windows with shape (step, window, feature). Internal arrays have shape (step, direction,
unit, window), so each operation is vectorised across both directions and accesses contiguous memory.
"""

from collections.abc import Callable

import numpy as np

from zonepulse.llm.labelled import sigmoid

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]

_ATTENTION_MASK_VALUE = -1e4


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return random initial weights. Gate matrix rows are ordered as update gate, reset gate, candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit and a backward function, attending only to steps where ``attention_mask`` is true.

    The backward function maps the loss gradient w.r.t. the logits to the gradients w.r.t. the weights and inputs.
    """
    seq_len, batch_size, _ = inputs.shape
    gru_inputs = _reverse_backward_direction(np.stack([inputs, inputs], axis=1))
    states, gru_backward = _run_bidirectional_gru(weights, gru_inputs)
    concat_states = _reverse_backward_direction(states).reshape(seq_len, -1, batch_size)
    scores = np.where(
        attention_mask, weights["attention"] @ concat_states, _ATTENTION_MASK_VALUE
    )
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so pooling its values is the same as applying it to the pooled states.
    values = weights["output"] @ concat_states
    pooled = (attention * values).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_values = attention * grad_logits
        grad_scores = grad_values * (values - pooled)
        head_grads = {"output": grad_values, "attention": grad_scores}
        grad_concat_states = sum(
            weights[name][:, None] * grad_head[:, None]
            for name, grad_head in head_grads.items()
        )
        gradients, grad_gru_inputs = gru_backward(
            _reverse_backward_direction(grad_concat_states.reshape(states.shape))
        )
        gradients |= {
            name: np.einsum("tuw,tw->u", concat_states, grad_head)
            for name, grad_head in head_grads.items()
        }
        return gradients | {
            "output_bias": grad_logits.sum(keepdims=True)
        }, _reverse_backward_direction(grad_gru_inputs).sum(axis=1)

    return pooled + weights["output_bias"], backward


def _reverse_backward_direction(values: np.ndarray) -> np.ndarray:
    """Reverse the time axis of the backward direction."""
    return np.stack([values[:, 0], values[::-1, 1]], axis=1)


def _run_bidirectional_gru(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return the hidden states of both directions at each step and a function for backpropagation through time."""
    seq_len, _, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    gate_slice = slice(0, 2 * hidden_size)
    candidate_slice = slice(2 * hidden_size, None)
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
    activations = []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[step].mT + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, gate_slice] + hidden_proj[:, gate_slice])
        update, reset = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, candidate_slice] + reset * hidden_proj[:, candidate_slice]
        )
        states[step + 1] = candidate + update * (states[step] - candidate)
        activations.append((update, reset, candidate, hidden_proj[:, candidate_slice]))

    def backward(grad_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, seq_len, 2, 3 * hidden_size, batch_size), inputs.dtype
        )
        grad_from_next_step = 0
        for step, (update, reset, candidate, candidate_hidden_proj) in reversed(
            list(enumerate(activations))
        ):
            grad_state = grad_states[step] + grad_from_next_step
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
            grad_input_proj[step] = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_hidden_proj[step] = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_from_next_step = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[step]
            )
        gradients = {
            "input": (grad_input_proj @ inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
        }
        return gradients, grad_input_proj.mT @ weights["input"]

    return states[1:], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    _DECAYS = (0.9, 0.99)

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            corrected_moments = []
            for moment, decay, observed in zip(
                self._moments[name], self._DECAYS, (gradient, gradient**2)
            ):
                moment += (1 - decay) * (observed - moment)
                corrected_moments.append(moment / (1 - decay**self._steps))
            self._weights[name] -= (
                learning_rate
                * corrected_moments[0]
                / (np.sqrt(corrected_moments[1]) + 1e-6)
            )
