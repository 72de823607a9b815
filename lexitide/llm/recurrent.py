"""Forward and backward passes of a bidirectional GRU with attention pooling.

A batch of windows has shape ``[step, window, input]``. Internally, the window axis comes last and both
directions are computed together, so that every operation runs over long contiguous rows.
"""

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Network(NamedTuple):
    """Model weights. Axis 0 of the first three fields is the direction; gate order is update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, n_inputs: int, n_hidden: int, rng: np.random.Generator
    ) -> "Network":
        shapes = (
            (2, 3 * n_hidden, n_inputs),
            (2, 3 * n_hidden, n_hidden),
            (2, 3 * n_hidden, 1),
        )
        shapes += (2 * n_hidden,), (2 * n_hidden,), (1,)
        scales = n_inputs**-0.5, 0.5 * n_hidden**-0.5, 0, 0, 0.1, 0
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in zip(shapes, scales)
            )
        )

    def logits(self, windows: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per window. Attention ignores steps where ``mask[step, window]`` is false."""
        return self._pool(self._run(windows), mask)[0]

    def gradients(
        self,
        windows: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
        false_alarms: float,
    ) -> tuple["Network", np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the weights and the input windows.

        ``false_alarms`` models label noise: it is the assumed fraction of true negatives labelled 1. This
        down-weights positive labels that the window gives no evidence for.
        """
        tape = []
        states = self._run(windows, tape)
        logits, attn_weights, step_logits = self._pool(states, mask)
        probs = sigmoid(logits)
        posterior = (
            labels.astype(logits.dtype) * probs / (probs + false_alarms * (1 - probs))
        )
        d_logits = (probs - posterior) / len(labels)
        d_step_logits = d_logits * attn_weights
        d_attn_scores = d_step_logits * (step_logits - (logits - self.output_bias))
        d_states = (
            self.output[:, None] * d_step_logits[:, None]
            + self.attention[:, None] * d_attn_scores[:, None]
        )

        n_hidden = self.recurrent.shape[2]
        d_states = np.stack([d_states[:, :n_hidden], d_states[::-1, n_hidden:]], axis=1)
        d_inputs, d_recurrent, d_gate_bias = map(np.zeros_like, self[:3])
        d_windows = np.zeros_like(windows)
        d_state_carry = 0
        for step, (
            step_input,
            prev_state,
            gates,
            candidate_proj,
            candidate,
        ) in reversed(list(enumerate(tape))):
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            d_state = d_states[step] + d_state_carry
            d_candidate = d_state * update * (1 - candidate**2)
            d_gates = (
                np.concatenate(
                    [d_state * (candidate - prev_state), d_candidate * candidate_proj],
                    1,
                )
                * gates
                * (1 - gates)
            )
            d_input_proj = np.concatenate([d_gates, d_candidate], 1)
            d_hidden_proj = np.concatenate([d_gates, d_candidate * reset], 1)
            d_inputs += d_input_proj @ step_input.swapaxes(1, 2)
            d_recurrent += d_hidden_proj @ prev_state.swapaxes(1, 2)
            d_gate_bias += d_input_proj.sum(2, keepdims=True)
            d_forward_input, d_backward_input = (
                d_input_proj.swapaxes(1, 2) @ self.inputs
            )
            d_windows[step] += d_forward_input
            d_windows[-1 - step] += d_backward_input
            d_state_carry = (
                d_state * (1 - update) + self.recurrent.swapaxes(1, 2) @ d_hidden_proj
            )

        d_attention, d_output = (
            np.einsum("shw,sw->h", states, grad)
            for grad in (d_attn_scores, d_step_logits)
        )
        d_output_bias = d_logits.sum(keepdims=True)
        return (
            Network(
                d_inputs, d_recurrent, d_gate_bias, d_attention, d_output, d_output_bias
            ),
            d_windows,
        )

    def _run(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the hidden states as ``[step, hidden unit, window]``, with both directions' units concatenated."""
        (n_steps, n_windows, _), n_hidden = windows.shape, self.recurrent.shape[2]
        states = np.empty((n_steps, 2 * n_hidden, n_windows), windows.dtype)
        state = np.zeros((2, n_hidden, n_windows), windows.dtype)
        for step in range(n_steps):
            step_input = windows[[step, -1 - step]].swapaxes(1, 2)
            input_proj = self.inputs @ step_input + self.gate_bias
            hidden_proj = self.recurrent @ state
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            candidate_proj = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(
                input_proj[:, 2 * n_hidden :] + gates[:, n_hidden:] * candidate_proj
            )
            if tape is not None:
                tape.append((step_input, state, gates, candidate_proj, candidate))
            state = state + gates[:, :n_hidden] * (candidate - state)
            states[step, :n_hidden], states[-1 - step, n_hidden:] = state
        return states

    def _pool(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        attn_scores = np.where(mask, self.attention @ states, -np.inf)
        attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        step_logits = self.output @ states
        return (
            (attn_weights * step_logits).sum(axis=0) + self.output_bias,
            attn_weights,
            step_logits,
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the network's weights in place."""

    def __init__(self, network: Network):
        self._network, self._steps = network, 0
        self._means, self._squares = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )

    def step(self, gradients: Network, learning_rate: float) -> None:
        self._steps += 1
        for weights, gradient, first_moment, second_moment in zip(
            self._network, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
