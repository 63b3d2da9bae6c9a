"""A small causal self-attention language model in numpy: the part of scoring that runs inside a task.

Each token's embedding queries those of the tokens before it, through one attention head with a learned bias per
distance. A softmax over all subwords would cost a thousand times as much as that, so the token and what it
attended to predict a few latent classes, and each class has its own distribution over the vocabulary:
p(token | context) = sum over classes of p(class | context) p(token | class). The network learns by gradient
ascent, and the class distributions by counting expected occurrences.

Arrays have one row per feature and one column per token, so that every numpy loop is long and contiguous.
"""

import copy
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided, sliding_window_view

_TOKENS_PER_BATCH = 8192
# Few texts are learned in smaller batches, so that a pass over them still makes this many steps.
_MIN_STEPS = 200
_LEARNING_RATE = 0.05
_PRIOR_COUNT = 1e-3
# Logits are held within this, which spares the softmax a pass for the maximum.
_LOGIT_LIMIT = 20.0
# The softmax takes e^x as (1 + x / 2^n)^(2^n), which is several times faster than ``numpy.exp``.
_SQUARINGS = 6
_TABLES = ("embedding", "counts")


@dataclass(frozen=True)
class Architecture:
    """A prediction attends to ``context`` tokens. A window scores ``stride`` tokens and reaches back for theirs."""

    width: int = 8
    n_classes: int = 16
    context: int = 8
    stride: int = 64

    def __post_init__(self):
        if min(self.width, self.n_classes, self.context, self.stride) < 1:
            raise ValueError("all sizes of a model must be positive")


class _Activations(NamedTuple):
    """``classes``, and the ``joint`` probability of each with the target, are yet to be divided by the classes' sum."""

    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    features: np.ndarray
    classes: np.ndarray
    joint: np.ndarray


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    logits *= 0.5**_SQUARINGS
    logits += 1
    for _ in range(_SQUARINGS):
        np.square(logits, out=logits)
    return logits


def _sliding_window_view(values: np.ndarray, n_places: int, step: int) -> np.ndarray:
    """A view with one more axis, along which the columns are shifted by ``step`` at a time."""
    *rows, n_columns = values.shape
    strides = *values.strides[:-1], step * values.strides[-1], values.strides[-1]
    return as_strided(
        values, (*rows, n_places, n_columns - (n_places - 1) * step), strides
    )


def _sliding_window_backward(
    weights: np.ndarray, values: np.ndarray, step: int
) -> np.ndarray:
    """The reverse of reading a ``_band``: for each input, the weighted values of the targets that read it."""
    margin = (len(weights) - 1) * step
    padded = np.zeros(
        (len(weights) + len(values), margin + values.shape[1] + margin), values.dtype
    )
    np.concatenate(
        [weights[::-1], values], out=padded[:, margin : margin + values.shape[1]]
    )
    shifted = _sliding_window_view(padded, len(weights), step)
    return np.einsum("kku,dku->du", shifted[: len(weights)], shifted[len(weights) :])


def _scatter_add_columns(
    table: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> None:
    """``table[:, columns] += values``, where columns may repeat."""
    for row, more in zip(table, values):
        np.add.at(row, columns, more)


class AttentionModel:
    """The model over ``n_ids`` subwords and an end mark. All weights are views of the one vector ``parameters``.

    With one head, the query and key projections act only as their product, and so do value and output. Each
    product is kept as one matrix. A batch of windows is an array of ids with one column per window.
    """

    def __init__(
        self,
        n_ids: int,
        architecture: Architecture,
        parameters: np.ndarray | None = None,
    ):
        self.architecture = architecture
        self.end_id = n_ids
        self.padding_id = n_ids + 1
        width = architecture.width
        n_classes = architecture.n_classes
        shapes = {
            "query_key": (width, width),
            "distance_bias": (architecture.context, 1),
            "output": (n_classes, 2 * width),
            "embedding": (width, n_ids + 2),
            "counts": (n_classes, n_ids + 2),
        }
        ends = np.cumsum([math.prod(shape) for shape in shapes.values()])
        self.first_count = int(ends[-2])
        if parameters is None:
            parameters = (
                np.random.default_rng(0).normal(0, 0.3, ends[-1]).astype(np.float32)
            )
            parameters[self.first_count :] = _PRIOR_COUNT * np.exp(
                3 * parameters[self.first_count :]
            )
        self.parameters = parameters
        self.weights = {
            name: part.reshape(shapes[name])
            for name, part in zip(shapes, np.split(parameters, ends))
        }
        self._class_totals = self.weights["counts"][:, : self.padding_id].sum(
            axis=1, dtype=float, keepdims=True
        )

    def _narrowed(
        self, ids: np.ndarray
    ) -> tuple["AttentionModel", np.ndarray, np.ndarray]:
        """A model for just these ids, the ids in its numbering, and its columns in this model's tables.

        It shares the dense weights. Its own tables begin with the commonest ids, and so stay in the processor's cache.
        """
        counts = np.bincount(ids, minlength=self.end_id)
        columns = np.r_[
            np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)],
            self.end_id,
            self.padding_id,
        ]
        narrow = copy.copy(self)
        numbers = np.zeros(self.padding_id + 1, np.int32)
        narrow.end_id, narrow.padding_id, numbers[columns] = (
            len(columns) - 2,
            len(columns) - 1,
            np.arange(len(columns)),
        )
        narrow.weights = self.weights | {
            name: self.weights[name].take(columns, axis=1) for name in _TABLES
        }
        return narrow, numbers.take(ids), columns

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping windows, one per row, over the texts ``ids[offsets[i]:offsets[i + 1]]``, and the text of each.

        A text stands between two end marks, with padding around them. Its tokens and the closing mark are each
        among the last ``stride`` ids of exactly one window.
        """
        context = self.architecture.context
        stride = self.architecture.stride
        lengths = np.diff(offsets)
        n_windows = lengths // stride + 1
        firsts = np.cumsum(context + n_windows * stride) - n_windows * stride
        padded = np.full(firsts[-1] + n_windows[-1] * stride, self.padding_id, np.int32)
        for first, start, length in zip(firsts, offsets, lengths):
            padded[first : first + length] = ids[start : start + length]
        padded[firsts - 1] = padded[firsts + lengths] = self.end_id
        owners = np.repeat(np.arange(len(lengths)), n_windows)
        return (
            sliding_window_view(padded, context + stride)[
                np.arange(len(owners)) * stride + owners * context
            ],
            owners,
        )

    def _batches(self, windows: np.ndarray, at_least: int = 1) -> list[np.ndarray]:
        size = max(
            min(
                _TOKENS_PER_BATCH // self.architecture.stride, len(windows) // at_least
            ),
            1,
        )
        return [
            np.ascontiguousarray(windows[row : row + size].T, np.intp)
            for row in range(0, len(windows), size)
        ]

    def _targets(self, batch: np.ndarray) -> np.ndarray:
        return batch[self.architecture.context :].ravel()

    def _forward(self, batch: np.ndarray) -> _Activations:
        weights = self.weights
        inputs = batch[:-1].ravel()
        n_windows = batch.shape[1]
        # The band is the causal mask: it gives each target the inputs before it, farthest first, and no later one.
        keys = _sliding_window_view(
            weights["embedding"].take(inputs, axis=1, mode="wrap"),
            self.architecture.context,
            n_windows,
        )
        is_text = _sliding_window_view(
            (inputs != self.padding_id).astype(keys.dtype),
            self.architecture.context,
            n_windows,
        )
        queries = weights["query_key"] @ keys[:, -1]
        scores = np.einsum("dt,dkt->kt", queries, keys)
        scores += weights["distance_bias"]
        attention = _exp_in_place(scores)
        attention[:-1] *= is_text[:-1]
        attention *= 1 / attention.sum(axis=0)
        features = np.concatenate(
            [keys[:, -1], np.einsum("kt,dkt->dt", attention, keys)]
        )
        classes = _exp_in_place(weights["output"] @ features)
        joint = weights["counts"].take(self._targets(batch), axis=1, mode="wrap")
        joint *= (1 / self._class_totals).astype(joint.dtype)
        joint *= classes
        return _Activations(keys, queries, attention, features, classes, joint)

    def log10_probabilities(self, batch: np.ndarray) -> np.ndarray:
        """The log10 probability of each of the last ``stride`` ids of each window; 0 for padding."""
        seen = self._forward(batch)
        logs = np.log10(seen.joint.sum(axis=0) / seen.classes.sum(axis=0))
        return np.where(self._targets(batch) == self.padding_id, 0, logs).reshape(
            -1, batch.shape[1]
        )

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log10 probability of each text and its end."""
        narrow, ids, _ = self._narrowed(ids)
        windows, owners = narrow.windows(ids, offsets)
        sums = [
            narrow.log10_probabilities(batch).sum(axis=0, dtype=float)
            for batch in self._batches(windows)
        ]
        return np.bincount(owners, np.concatenate(sums))

    def gradients(
        self, batch: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """The log likelihood's gradient by each dense weight and by each input, and each target's class shares."""
        seen = self._forward(batch)
        n_windows = batch.shape[1]
        is_target = (self._targets(batch) != self.padding_id).astype(seen.joint.dtype)
        shares = seen.joint
        shares *= is_target / shares.sum(axis=0)
        by_logits = seen.classes
        by_logits *= -is_target / by_logits.sum(axis=0)
        by_logits += shares

        by_latest, by_attended = np.split(self.weights["output"].T @ by_logits, 2)
        by_scores = np.einsum("dt,dkt->kt", by_attended, seen.keys)
        by_scores -= np.einsum("kt,kt->t", by_scores, seen.attention)
        by_scores *= seen.attention
        by_queries = np.einsum("kt,dkt->dt", by_scores, seen.keys)
        by_inputs = _sliding_window_backward(seen.attention, by_attended, n_windows)
        by_inputs += _sliding_window_backward(by_scores, seen.queries, n_windows)
        by_latest += self.weights["query_key"].T @ by_queries
        by_inputs[:, -len(is_target) :] += by_latest
        dense = {
            "query_key": by_queries @ seen.keys[:, -1].T,
            "distance_bias": by_scores.sum(axis=1, keepdims=True),
            "output": by_logits @ seen.features.T,
        }
        return dense, by_inputs, shares

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """One pass over all windows of the texts in a fixed random order, by AdaGrad with one rate per embedding.

        Later batches know the classes better, so their counts weigh more; on average a token counts once.
        """
        narrow, ids, columns = self._narrowed(ids)
        narrow._learn_windows(narrow.windows(ids, offsets)[0])
        for name in _TABLES:
            self.weights[name][:, columns] = narrow.weights[name]

    def _learn_windows(self, windows: np.ndarray) -> None:
        batches = self._batches(
            windows[np.random.default_rng(0).permutation(len(windows))], _MIN_STEPS
        )
        squares = {}
        embedding_squares = np.full(self.padding_id + 1, 1e-3, self.parameters.dtype)
        for step, batch in enumerate(batches):
            dense, by_inputs, shares = self.gradients(batch)
            for name, gradient in dense.items():
                squares[name] = squares.get(name, 1e-3) + gradient**2
                self.weights[name] += _LEARNING_RATE * gradient / np.sqrt(squares[name])

            inputs = batch[:-1].ravel()
            np.add.at(
                embedding_squares,
                inputs,
                np.einsum("dt,dt->t", by_inputs, by_inputs) / len(by_inputs),
            )
            by_inputs *= _LEARNING_RATE / np.sqrt(embedding_squares.take(inputs))
            _scatter_add_columns(self.weights["embedding"], inputs, by_inputs)

            shares *= (2 * step + 1) / len(batches)
            _scatter_add_columns(self.weights["counts"], self._targets(batch), shares)
            self._class_totals += np.einsum("ct->c", shares)[:, None]
