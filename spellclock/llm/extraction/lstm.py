"""A NumPy bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated in one matrix without padding. Each time step processes all sequences that are still
active, in both directions at once.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from spellclock.llm.arrays import lengths_to_offsets, sigmoid

ROWS_PER_BATCH = 8192
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class BiLstm:
    """A dense embedding layer, forward and backward LSTMs, and a linear layer over the outputs of all three."""

    def __init__(
        self,
        input_dim: int,
        rng: np.random.Generator,
        embedded: int = 40,
        hidden: int = 24,
    ) -> None:
        def init_weights(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        self._hidden = hidden
        self.weights = {
            "embed": init_weights(32, input_dim, embedded),
            "embed_bias": np.zeros(embedded, np.float32),
            # Gate order along the last axis: input, forget, output, cell candidate.
            "gates": init_weights(embedded + hidden, 2, embedded + hidden, 4 * hidden),
            "gates_bias": np.tile(
                np.repeat(np.float32([0, 1, 0, 0]), hidden), (2, 1, 1)
            ),
            "output": init_weights(embedded + 2 * hidden, embedded + 2 * hidden),
            "output_bias": np.zeros(1, np.float32),
        }

    def log_odds(self, features: Sequence, lengths: np.ndarray) -> np.ndarray:
        """Return the logit for each row. `features` can be any sequence that returns a matrix when sliced."""
        batch_starts = range(0, max(len(features), 1), ROWS_PER_BATCH)
        embedded = np.vstack(
            [
                self._embed(features[start : start + ROWS_PER_BATCH])
                for start in batch_starts
            ]
        )
        return (
            self._read(embedded, lengths) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def train(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float,
    ) -> None:
        """Train with Adam on (features, lengths, labels) batches, decaying the learning rate to zero."""
        first_moments, second_moments = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * min(1, 2 - 2 * step / steps)
                * (1 - _SQUARE_DECAY**step) ** 0.5
                / (1 - _MEAN_DECAY**step)
            )
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += (1 - _MEAN_DECAY) * (
                    gradient - first_moments[name]
                )
                second_moments[name] += (1 - _SQUARE_DECAY) * (
                    gradient**2 - second_moments[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        cache = []
        embedded = self._embed(features)
        states = self._read(embedded, lengths, cache)
        embed_dim = embedded.shape[1]
        d_logits = (
            sigmoid(states @ weights["output"] + weights["output_bias"]) - labels
        ) / len(features)
        d_embedded, *d_states = np.split(
            d_logits[:, None] * weights["output"],
            [embed_dim, embed_dim + self._hidden],
            axis=1,
        )
        d_gates = np.zeros_like(weights["gates"])
        d_gates_bias = np.zeros_like(weights["gates_bias"])
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self._hidden), embedded.dtype
        )
        for (
            row_indices,
            step_inputs,
            (input_gate, forget_gate, output_gate),
            candidate,
            prev_cell,
            tanh_cell,
        ) in reversed(cache):
            num_active = row_indices.shape[1]
            d_hidden = d_hidden_next[:, :num_active] + np.array(
                [d_states[0][row_indices[0]], d_states[1][row_indices[1]]]
            )
            d_cell = d_cell_next[:, :num_active] + d_hidden * output_gate * (
                1 - tanh_cell**2
            )
            d_preactivations = np.concatenate(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_hidden * tanh_cell * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates += step_inputs.swapaxes(1, 2) @ d_preactivations
            d_gates_bias += d_preactivations.sum(axis=1, keepdims=True)
            d_step_inputs = d_preactivations @ weights["gates"].swapaxes(1, 2)
            for direction in (0, 1):
                d_embedded[row_indices[direction]] += d_step_inputs[
                    direction, :, :embed_dim
                ]
            d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_step_inputs[..., embed_dim:],
                d_cell * forget_gate,
            )
        d_embedded = d_embedded * (embedded > 0)
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "gates": d_gates,
            "gates_bias": d_gates_bias,
            "output": d_logits @ states,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _embed(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            features @ self.weights["embed"] + self.weights["embed_bias"], 0
        )

    def _read(
        self, embedded: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return each row's embedding and both directions' hidden states. `cache` collects activations for backprop."""
        hidden_dim = self._hidden
        length_order = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)
        start_indices = np.array(
            [offsets[:-1][length_order], offsets[1:][length_order] - 1]
        )
        directions = np.array([[1], [-1]])
        states = np.zeros((2, len(embedded), hidden_dim), embedded.dtype)
        hidden, cell = np.zeros((2, 2, len(lengths), hidden_dim), embedded.dtype)
        for step, num_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            row_indices = start_indices[:, :num_active] + step * directions
            prev_cell = cell[:, :num_active]
            step_inputs = np.concatenate(
                [embedded[row_indices], hidden[:, :num_active]], axis=2
            )
            preactivations = (
                step_inputs @ self.weights["gates"] + self.weights["gates_bias"]
            )
            gates = sigmoid(preactivations[..., : 3 * hidden_dim])
            candidate = np.tanh(preactivations[..., 3 * hidden_dim :])
            input_gate = gates[..., :hidden_dim]
            forget_gate = gates[..., hidden_dim : 2 * hidden_dim]
            output_gate = gates[..., 2 * hidden_dim :]
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            states[0, row_indices[0]], states[1, row_indices[1]] = hidden
            if cache is not None:
                cache.append(
                    (
                        row_indices,
                        step_inputs,
                        (input_gate, forget_gate, output_gate),
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
        return np.hstack([embedded, *states])
