"""A small neural network that predicts a masked symbol from its left and right context.

The context window's embeddings feed a single ReLU layer. The output is a two-level hierarchical softmax, first over
symbol groups and then within the group, which is exactly normalized at a twentieth of the cost of a flat softmax.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

# Clipping logits prevents exp() overflow without an extra pass to find each row's maximum.
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``reach`` is the number of context symbols per side and ``width`` is the embedding size."""

    reach: int = 2
    width: int = 16
    hidden: int = 48
    groups: int = 32
    group_size: int = 64

    @property
    def n_symbols(self) -> int:
        return self.groups * self.group_size

    def layers(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each layer.

        An extra embedding pads positions beyond either end of the text. An extra hidden unit is fixed at 1, so the
        last row of each output layer acts as its bias and needs no separate pass.
        """
        units = self.hidden + 1
        return {
            "embedding": (self.n_symbols + 1, self.width),
            "hidden": (2 * self.reach * self.width, units),
            "hidden_bias": (units,),
            "group": (units, self.groups),
            "member": (self.groups, units, self.group_size),
        }


class WindowNetwork:
    """A network whose layers are views into one flat ``weights`` vector, which can be averaged and stored directly."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        sizes = {
            name: math.prod(dimensions) for name, dimensions in shape.layers().items()
        }
        self.shape = shape
        self.weights = (
            np.zeros(sum(sizes.values()), np.float32) if weights is None else weights
        )
        parts = np.split(self.weights, np.cumsum(list(sizes.values()))[:-1])
        self.layers = {
            name: part.reshape(shape.layers()[name]) for name, part in zip(sizes, parts)
        }

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, symbol_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize an untrained network that predicts the unigram distribution regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        layers = network.layers
        layers["embedding"][:] = rng.normal(0, 0.1, layers["embedding"].shape)
        layers["hidden"][:] = rng.normal(
            0, math.sqrt(2 / len(layers["hidden"])), layers["hidden"].shape
        )
        layers["hidden"][:, -1], layers["hidden_bias"][-1] = 0, 1
        counts = symbol_counts.reshape(shape.groups, shape.group_size) + 0.01
        layers["group"][-1] = np.log(counts.sum(axis=1) / counts.sum())
        layers["member"][:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log of each target's probability given its row of ``windows``."""
        forward = _ForwardPass(self, windows, targets)
        log_probs = np.empty(len(targets))
        log_probs[forward.order] = (
            forward.group.log_probabilities() + forward.member.log_probabilities()
        )
        return log_probs

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, in the same layout as ``weights``.

        The next call overwrites the returned array.
        """
        forward = _ForwardPass(self, windows, targets)
        layers = self.layers
        grads = self._slopes.layers
        grad_group = forward.group.slopes()
        grad_member = forward.member.slopes()

        np.dot(forward.hidden.T, grad_group, out=grads["group"])
        grad_hidden = np.empty_like(forward.hidden)
        grads["member"][
            [
                group
                for group in range(self.shape.groups)
                if group not in forward.rows_of_group
            ]
        ] = 0
        for group, rows in forward.rows_of_group.items():
            np.dot(
                forward.hidden[rows].T, grad_member[rows], out=grads["member"][group]
            )
            np.dot(grad_member[rows], layers["member"][group].T, out=grad_hidden[rows])
        grad_hidden += grad_group @ layers["group"].T
        grad_hidden *= forward.hidden > 0
        grad_hidden[:, -1] = 0
        np.dot(forward.inputs.T, grad_hidden, out=grads["hidden"])
        grads["hidden_bias"][:] = _row_sums(grad_hidden.T)

        grad_input = np.dot(
            grad_hidden, layers["hidden"].T, out=forward.inputs
        ).reshape(-1, self.shape.width)
        indices = self._embedding_places.take(forward.windows, axis=0)
        grads["embedding"][:] = 0
        np.add.at(
            _view_as_complex(grads["embedding"]).ravel(),
            indices.ravel(),
            _view_as_complex(grad_input).ravel(),
        )
        return self._slopes.weights

    @cached_property
    def _slopes(self) -> "WindowNetwork":
        return WindowNetwork(self.shape, np.zeros_like(self.weights))

    @cached_property
    def _embedding_places(self) -> np.ndarray:
        return np.arange(_view_as_complex(self.layers["embedding"]).size).reshape(
            self.shape.n_symbols + 1, -1
        )


class _ForwardPass:
    """A forward pass with examples sorted by target group, so each group needs only one matrix multiplication."""

    def __init__(
        self, network: WindowNetwork, windows: np.ndarray, targets: np.ndarray
    ):
        shape, layers = network.shape, network.layers
        self.order = np.argsort(targets, kind="stable")
        groups, members = np.divmod(targets.take(self.order), shape.group_size)
        bounds = np.searchsorted(groups, np.arange(shape.groups + 1)).tolist()
        self.rows_of_group = {
            group: slice(*span)
            for group, span in enumerate(pairwise(bounds))
            if span[0] < span[1]
        }

        self.windows = windows.take(self.order, axis=0).astype(np.intp)
        self.inputs = (
            layers["embedding"].take(self.windows, axis=0).reshape(len(targets), -1)
        )
        self.hidden = self.inputs @ layers["hidden"]
        self.hidden += layers["hidden_bias"]
        self.hidden.clip(0, np.inf, out=self.hidden)
        self.group = _Softmax(self.hidden @ layers["group"], groups)
        logits = np.empty((len(targets), shape.group_size), self.hidden.dtype)
        for group, rows in self.rows_of_group.items():
            np.dot(self.hidden[rows], layers["member"][group], out=logits[rows])
        self.member = _Softmax(logits, members)


class _Softmax:
    """Row-wise softmax, where ``choices`` holds each row's target class. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, choices: np.ndarray):
        self.odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        self.totals = _row_sums(self.odds)
        self.chosen = np.arange(0, logits.size, logits.shape[1]) + choices

    def log_probabilities(self) -> np.ndarray:
        return np.log(self.odds.take(self.chosen) / self.totals)

    def slopes(self) -> np.ndarray:
        """Return the gradient of the negative log-likelihood with respect to the logits."""
        self.odds /= self.totals[:, None]
        self.odds.ravel()[self.chosen] -= 1
        return self.odds


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _view_as_complex(matrix: np.ndarray) -> np.ndarray:
    """View adjacent column pairs as complex numbers to halve the scatter-add work. No-op for an odd column count."""
    return (
        matrix
        if matrix.shape[1] % 2
        else matrix.view(np.result_type(matrix, np.complex64))
    )
