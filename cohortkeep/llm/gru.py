"""NumPy implementation of a GRU language model with a class-factored softmax.

A token's probability is P(class) * P(token | class), so a step costs about twice the square root
of the vocabulary size. Texts are processed in batches. Arrays in the recurrence have the batch
dimension last, which keeps each gate contiguous in memory.
"""

from __future__ import annotations

import math

import numpy as np

from cohortkeep.llm.ragged import RaggedArray

# End-of-text token. It resets the hidden state, so it also serves as the next text's start token.
END = 0
_TOKENS_PER_WINDOW = 8192
# Small enough for the arrays to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024


class Gru:
    """GRU language model whose weights are views into one flat ``parameters`` vector.

    Class ``c`` contains the tokens from ``class_starts[c]`` up to ``class_starts[c + 1]``.
    """

    def __init__(
        self, class_starts: np.ndarray, size: int, parameters: np.ndarray | None = None
    ):
        n_tokens = int(class_starts[-1])
        n_classes = len(class_starts) - 1
        shapes = [
            *((n_tokens, size), (3 * size, size), (3 * size, size), (3 * size, 1)),
            *((n_classes, size), (n_classes, 1), (n_tokens, size), (n_tokens, 1)),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.class_starts, self.size = class_starts, size
        self.parameters = (
            np.zeros(ends[-1], np.float32) if parameters is None else parameters
        )
        views = list(map(np.reshape, np.split(self.parameters, ends[:-1]), shapes))
        self.embeddings, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.class_weights, self.class_bias, self.token_weights, self.token_bias = (
            views[4:]
        )
        self._layers = (views[4:6], views[6:])
        self._class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(class_starts)
        )

    def __reduce__(self) -> tuple:
        return Gru, (self.class_starts, self.size, self.parameters)

    @classmethod
    def from_unigrams(cls, probabilities: np.ndarray, size: int, n_classes: int) -> Gru:
        """Create an untrained model that predicts the unigram probabilities in any context.

        Classes have equal sums of square-root probability, so frequent tokens get small classes.
        """
        sqrt_cumsum = np.sqrt(probabilities).cumsum()
        boundaries = sqrt_cumsum.searchsorted(
            sqrt_cumsum[-1] * np.arange(n_classes) / n_classes
        )
        model = cls(np.union1d(boundaries, [len(sqrt_cumsum)]), size)
        rng = np.random.default_rng(0)
        model.embeddings[:] = rng.normal(0, 0.1, model.embeddings.shape)
        for weights in (model.from_input, model.from_state):
            weights[:] = rng.normal(0, size**-0.5, weights.shape)
        # Spread the update gate biases so that units range from short-term to long-term memory.
        model.gate_bias[size : 2 * size, 0] = np.linspace(-2, 3, size)
        model.token_bias[:, 0] = np.log(probabilities)
        model.class_bias[:, 0] = np.log(
            np.add.reduceat(probabilities, model.class_starts[:-1])
        )
        return model

    def with_parameters(self, parameters: np.ndarray | None) -> Gru:
        return Gru(self.class_starts, self.size, parameters)

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's natural log-likelihood, carrying the state across the whole text."""
        order = np.argsort(-texts.lengths, kind="stable")
        totals = np.zeros(len(texts.lengths))
        for start in range(0, len(order), _INFERENCE_BATCH_SIZE):
            batch_indices = order[start : start + _INFERENCE_BATCH_SIZE]
            totals[batch_indices] = self._score_lanes(texts.take(batch_indices))
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss and the hidden state for the next window.

        ``inputs`` and ``targets`` have shape (steps, batch), and negative targets are padding.
        Backpropagation is truncated at the start of the window.
        """
        size = self.size
        grads = self.with_parameters(None)
        mask = targets >= 0
        outputs, state = self._advance(inputs, state, cache := [])
        _, d_output = self._predict(outputs, targets, mask, grads)
        d_state = np.zeros_like(state)
        d_input = np.empty((size, *inputs.shape), np.float32)
        d_gates = np.empty((3 * size, inputs.shape[1]), np.float32)
        d_reset, d_update, d_candidate = np.split(d_gates, 3)
        for step in reversed(range(len(inputs))):
            embedded, state_mask, prev_state, gates, candidate_proj, candidate = cache[
                step
            ]
            d_state += d_output[step].T
            d_carry = d_state * gates[size:]
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, candidate_proj, out=d_reset)
            np.multiply(d_state, prev_state - candidate, out=d_update)
            d_gates[: 2 * size] *= gates * (1 - gates)
            grads.gate_bias += d_gates.sum(axis=1, keepdims=True)
            grads.from_input += d_gates @ embedded
            d_input[:, step] = self.from_input.T @ d_gates
            # The previous state affects the candidate only through the reset gate.
            d_candidate *= gates[:size]
            grads.from_state += d_gates @ prev_state.T
            d_state = (self.from_state.T @ d_gates + d_carry) * state_mask
        tokens = inputs.ravel()
        n_tokens = len(self.embeddings)
        for dim, grad in enumerate(d_input):
            grads.embeddings[:, dim] = np.bincount(tokens, grad.ravel(), n_tokens)
        return grads.parameters / np.float32(mask.sum()), state

    def _score_lanes(self, texts: RaggedArray) -> np.ndarray:
        """Score a batch of texts sorted longest first, shrinking the batch as texts finish."""
        starts = texts.offsets
        lengths = texts.lengths
        steps_done = 0
        totals = np.zeros(len(lengths))
        state = np.zeros((self.size, len(lengths)), np.float32)
        while n_active := np.count_nonzero(lengths > steps_done):
            # Inference does not cache activations, so it can use longer windows than training.
            n_steps = min(
                4 * _TOKENS_PER_WINDOW // n_active + 1, lengths[0] - steps_done
            )
            steps = steps_done + np.arange(n_steps)[:, None]
            mask = steps < lengths[:n_active]
            positions = starts[:n_active] + steps
            inputs = np.where(
                steps > 0, texts.values.take(positions - 1, mode="clip"), END
            )
            outputs, state = self._advance(inputs, state[:, :n_active])
            targets = texts.values.take(positions, mode="clip")
            totals[:n_active] += self._predict(outputs, targets, mask)[0].sum(
                axis=0, dtype=float
            )
            steps_done += n_steps
        return totals

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward pass outputs and final state. Save activations to ``cache`` if set."""
        size = self.size
        outputs = np.empty((*inputs.shape, self.size), np.float32)
        for step, state_mask in enumerate((inputs != END).astype(np.float32)):
            embedded = self.embeddings.take(inputs[step], axis=0)
            prev_state = state * state_mask
            input_proj = self.from_input @ embedded.T
            state_proj = self.from_state @ prev_state
            input_proj += self.gate_bias
            gates = state_proj[: 2 * size]
            candidate_proj = state_proj[2 * size :]
            gates += input_proj[: 2 * size]
            _sigmoid_in_place(gates)
            candidate = np.tanh(input_proj[2 * size :] + gates[:size] * candidate_proj)
            state = candidate + gates[size:] * (prev_state - candidate)
            outputs[step] = state.T
            if cache is not None:
                cache.append(
                    (embedded, state_mask, prev_state, gates, candidate_proj, candidate)
                )
        return outputs, state

    def _predict(
        self,
        outputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        grads: Gru | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log-probabilities of the targets selected by ``mask``.

        If ``grads`` is given, accumulate the softmax layers' gradients into it and also return the
        gradient of the loss with respect to ``outputs``.
        """
        n_classes = len(self.class_bias)
        classes = np.where(mask, self._class_of.take(targets), n_classes).ravel()
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order)
        sorted_targets = targets.take(order)
        hidden = outputs.reshape(-1, self.size).take(order, axis=0)
        log_probs = np.zeros(len(order), np.float32)
        d_hidden = np.zeros_like(hidden) if grads else None
        # Outputs lie between -1 and 1, so exp cannot overflow if the weights are small enough.
        is_exp_safe = all(
            np.abs(weights).max() * self.size < 70 for weights, _ in self._layers
        )

        def apply_softmax(
            layer: int, units: slice, rows: slice, labels: np.ndarray
        ) -> None:
            weights, bias = (param[units] for param in self._layers[layer])
            scores = weights @ hidden[rows].T
            scores += bias - bias.max()
            if not is_exp_safe:
                scores -= scores.max(axis=0)
            label_indices = np.multiply(
                labels, len(labels), dtype=np.int64
            ) + np.arange(len(labels))
            label_logits = scores.take(label_indices)
            sum_exp = np.ones(len(scores), np.float32) @ np.exp(scores, out=scores)
            log_probs[rows] += label_logits - np.log(sum_exp)
            if grads:
                scores *= 1 / sum_exp
                scores.reshape(-1)[label_indices] -= 1
                d_weights, d_bias = grads._layers[layer]
                d_weights[units] += scores @ hidden[rows]
                d_bias[units, 0] += scores @ np.ones_like(sum_exp)
                d_hidden[rows] += scores.T @ weights

        bounds = classes.searchsorted(np.arange(n_classes + 1)).tolist()
        for low in range(0, bounds[-1], _INFERENCE_BATCH_SIZE):
            rows = slice(low, min(low + _INFERENCE_BATCH_SIZE, bounds[-1]))
            apply_softmax(0, slice(None), rows, classes[rows])
        starts = self.class_starts.tolist()
        for start, stop, low, high in zip(starts, starts[1:], bounds, bounds[1:]):
            if high > low and stop - start > 1:
                apply_softmax(
                    1,
                    slice(start, stop),
                    slice(low, high),
                    sorted_targets[low:high] - start,
                )
        inverse_order = np.empty(targets.shape, np.int64)
        inverse_order.reshape(-1)[order] = np.arange(len(order))
        return log_probs.take(inverse_order), (
            d_hidden.take(inverse_order, axis=0) if grads else None
        )


class Trainer:
    """Train a copy of a model with Adam and truncated backpropagation through time."""

    def __init__(self, model: Gru, window: int, rate: float) -> None:
        self.model = model.with_parameters(model.parameters.copy())
        self._window = window
        self._rate = rate
        self._n_updates = 0
        self._mean, self._square = np.zeros((2, len(model.parameters)), np.float32)

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over concatenated texts, each terminated by ``END``."""
        # Large batches are faster, but small inputs use smaller ones to get about 100 updates.
        batch_size = max(min(len(tokens) // 100, _TOKENS_PER_WINDOW) // self._window, 1)
        targets = np.pad(
            tokens.astype(np.int64), (0, -len(tokens) % batch_size), constant_values=-1
        )
        inputs = np.concatenate([[END], np.maximum(targets[:-1], END)])
        inputs, targets = (
            array.reshape(batch_size, -1).T.copy() for array in (inputs, targets)
        )
        state = np.zeros((self.model.size, batch_size), np.float32)
        for start in range(0, len(inputs), self._window):
            steps = slice(start, start + self._window)
            grad, state = self.model.gradient(inputs[steps], targets[steps], state)
            self._update(grad / max(float(np.linalg.norm(grad)), 1.0))

    def _update(self, grad: np.ndarray) -> None:
        self._n_updates += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        rate = (
            self._rate
            * math.sqrt(1 - 0.99**self._n_updates)
            / (1 - 0.9**self._n_updates)
        )
        self.model.parameters -= rate * self._mean / (np.sqrt(self._square) + 1e-6)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
