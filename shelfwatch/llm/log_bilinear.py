"""The log-bilinear model of Mnih and Hinton (2007), trained by noise-contrastive estimation (Mnih and Teh, 2012)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from shelfwatch.llm.linear import sigmoid
from shelfwatch.llm.ragged import concat_ranges

CONTEXT_SIZE = 2
NUM_CLASSES = 64

_NOISE_SAMPLES = 8
_EXAMPLES_PER_NOISE_DRAW = 32
_SCORES_PER_MATMUL = 1 << 16
_SMALLEST_BATCH = 256
_LARGEST_BATCH = 8192
_BATCH_GROWTH = 1 / 64


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the sum of the vectors for each.

    Values are viewed as complex numbers so that two columns are summed at once.
    """
    unique_rows = np.flatnonzero(np.bincount(rows))
    row_to_group = np.empty(rows.max() + 1, np.intp)
    row_to_group[unique_rows] = np.arange(len(unique_rows))
    group_ids = row_to_group.take(rows)
    columns = values.view(np.result_type(values, np.complex64)).T
    sums = np.zeros((len(columns), len(unique_rows)), columns.dtype)
    for total, column in zip(sums, columns):
        np.add.at(total, group_ids, column)
    return unique_rows, np.ascontiguousarray(sums.T).view(values.dtype)


@dataclass(frozen=True)
class LogBilinear:
    """Predicts a symbol from the previous ``CONTEXT_SIZE`` symbols: first its class, then the symbol within that class.

    Each context embedding is multiplied by its position's matrix, and the results are summed into a
    predicted vector whose last entry is fixed at 1 for the bias term. The score of an *outcome* (a symbol
    or a class) is the dot product of its target embedding and the predicted vector, plus the log of its
    ``unigram`` probability (within its class, for a symbol). An untrained model therefore equals the
    unigram model, which is also the noise distribution. An *n-gram* is a row of context symbols, most
    recent first, followed by the target symbol.

    Attributes:
        bounds: Class ``c`` contains the symbols from ``bounds[c]`` up to, but excluding, ``bounds[c + 1]``.
        unigram: Probability of each outcome: ``room`` slots for symbols, followed by the classes.
        parameters: The target embeddings, position matrices and context embeddings, stacked by row.
            An extra context symbol, with id ``room``, marks the start of a text.
    """

    room: int
    bounds: np.ndarray
    unigram: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls,
        masses: np.ndarray,
        width: int,
        max_symbols: int | None = None,
        classes: int = NUM_CLASSES,
    ) -> LogBilinear:
        """Initialize a model deterministically from symbol ``masses`` sorted in descending order.

        The model is sized for ``max_symbols``, regardless of how many symbols are used. Classes are frequency
        bins with equal sums of square-root masses, which minimizes the expected class size per token.
        """
        if width % 2:
            raise ValueError("vectors need an even number of dimensions")
        max_symbols = max_symbols or len(masses)
        sqrt_masses = np.sqrt(masses)
        bins = np.floor(
            classes * (np.cumsum(sqrt_masses) - sqrt_masses) / sqrt_masses.sum()
        )
        bounds = np.append(np.unique(bins, return_index=True)[1], len(masses))
        class_masses = np.add.reduceat(masses, bounds[:-1])
        unigram = np.zeros(max_symbols + classes)
        unigram[: len(masses)] = masses / np.repeat(class_masses, np.diff(bounds))
        unigram[max_symbols : max_symbols + len(class_masses)] = (
            class_masses / class_masses.sum()
        )
        rng = np.random.default_rng(0)
        position_weights = rng.normal(0, width**-0.5, (CONTEXT_SIZE * width, width))
        blocks = (
            np.zeros((len(unigram), width)),
            position_weights,
            rng.normal(0, 0.1, (max_symbols + 1, width)),
        )
        return cls(max_symbols, bounds, unigram, np.vstack(blocks, dtype=np.float32))

    @cached_property
    def classes(self) -> np.ndarray:
        """The class of each symbol."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.uint16), np.diff(self.bounds)
        )

    @property
    def _positions(self) -> slice:
        return slice(
            len(self.unigram),
            len(self.unigram) + CONTEXT_SIZE * self.parameters.shape[1],
        )

    def _predicted(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's context row indices, concatenated context embeddings and predicted vector."""
        context_rows = ngrams[..., :CONTEXT_SIZE].astype(np.intp) + self._positions.stop
        context_vectors = self.parameters.take(context_rows, axis=0).reshape(
            -1, CONTEXT_SIZE * self.parameters.shape[1]
        )
        predicted = context_vectors @ self.parameters[self._positions]
        predicted[:, -1] = 1
        return context_rows, context_vectors, predicted.reshape(*ngrams.shape[:-1], -1)

    def contrastive_gradient(
        self, ngrams: np.ndarray, weights: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the noise-contrastive loss, as parameter row indices and their gradients.

        Args:
            ngrams: Groups of n-grams, weighted by ``weights``. All target symbols in a group belong to one class.
            noise: Noise samples for each group, split equally between classes and symbols of the group's class.
        """
        context_rows, context_vectors, predicted = self._predicted(ngrams)
        symbols = ngrams[..., -1].astype(np.intp)
        width = predicted.shape[-1]
        shared_rows = np.column_stack(
            [self.classes[symbols[:, 0]].astype(np.intp) + self.room, noise]
        )
        target_vectors, shared_vectors = (
            self.parameters.take(rows, axis=0) for rows in (symbols, shared_rows)
        )

        noise_log_odds = float(np.log(noise.shape[1] / 2))
        target_error = (
            (
                sigmoid(
                    np.einsum("lew,lew->le", predicted, target_vectors) - noise_log_odds
                )
                - 1
            )
            * weights
        )[..., None]
        shared_error = sigmoid(predicted @ shared_vectors.mT - noise_log_odds)
        shared_error[..., 0] -= 1
        shared_error *= weights[..., None]
        grad_predicted = (
            target_error * target_vectors + shared_error @ shared_vectors
        ).reshape(-1, width)
        grad_predicted[:, -1] = 0
        rows, gradients = zip(
            (symbols, target_error * predicted),
            (shared_rows, shared_error.mT @ predicted),
            (np.r_[self._positions], context_vectors.T @ grad_predicted),
            (context_rows, grad_predicted @ self.parameters[self._positions].T),
        )
        return _sum_by_row(
            np.concatenate(rows, axis=None),
            np.concatenate(gradients, axis=None).reshape(-1, width),
        )

    def _log_normalisers(self, outcomes: slice, predicted: np.ndarray) -> np.ndarray:
        """Compute each predicted vector's log softmax normaliser over ``outcomes``, using batched matrix products."""
        targets = self.parameters[outcomes]
        unigram = self.unigram[outcomes].astype(np.float32)
        normalisers = np.empty(len(predicted))
        batch_size = 1 + _SCORES_PER_MATMUL // len(targets)
        for start in range(0, len(predicted), batch_size):
            scores = targets @ predicted[start : start + batch_size].T
            max_scores = scores.max(axis=0)
            scores -= max_scores
            normalisers[start : start + batch_size] = max_scores + np.log(
                unigram @ np.exp(scores, scores)
            )
        return normalisers

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target symbol given its context, normalised over all symbols."""
        predicted = self._predicted(ngrams)[2]
        classes = self.classes.take(ngrams[:, -1])
        log_probs = -self._log_normalisers(
            slice(self.room, self.room + len(self.bounds) - 1), predicted
        )
        for outcomes in (ngrams[:, -1], classes.astype(np.intp) + self.room):
            targets = self.parameters.take(outcomes, axis=0)
            log_probs += np.einsum("ew,ew->e", predicted, targets) + np.log(
                self.unigram.take(outcomes)
            )
        indices_by_class = np.split(
            np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))
        )
        for start, end, indices in zip(self.bounds, self.bounds[1:], indices_by_class):
            log_probs[indices] -= self._log_normalisers(
                slice(start, end), predicted.take(indices, axis=0)
            )
        return log_probs


class Trainer:
    """Trains a private copy of a model with Adagrad.

    The batch size grows with the number of n-grams seen, so small datasets still get many update steps.
    """

    def __init__(self, model: LogBilinear, seed: int, learning_rate: float = 0.2):
        self.model = replace(model, parameters=model.parameters.copy())
        self._random = np.random.default_rng(seed)
        self._rate = learning_rate
        self._seen = 0
        # A large initial accumulator keeps updates to rare symbols small, which avoids overfitting small datasets.
        self._squares = np.full(model.parameters.shape, 10, np.float32)
        # Stacked CDFs: each distribution sums to 1, so class c spans c to c + 1 and the class distribution comes last.
        self._share_ends = np.cumsum(model.unigram)

    def _noise(self, classes: np.ndarray) -> np.ndarray:
        """Draw one row of noise samples per given class: random classes, then random symbols from that class."""
        model = self.model
        num_classes = len(self.model.bounds) - 1
        cdf_offsets = np.repeat(
            np.column_stack([np.full(len(classes), num_classes), classes]),
            _NOISE_SAMPLES,
            axis=1,
        )
        samples = np.searchsorted(
            self._share_ends, cdf_offsets + self._random.random(cdf_offsets.shape)
        )
        return np.minimum(samples, model.room + num_classes - 1)

    def _step(self, ngrams: np.ndarray) -> None:
        """Split the n-grams into single-class groups, pad them with zero-weight examples and take one Adagrad step."""
        classes = self.model.classes.take(ngrams[:, -1])
        counts = np.bincount(classes)
        groups_per_class = -(-counts // _EXAMPLES_PER_NOISE_DRAW)
        slots = concat_ranges(
            _EXAMPLES_PER_NOISE_DRAW * (np.cumsum(groups_per_class) - groups_per_class),
            counts,
        )
        indices, weights = (
            np.zeros((groups_per_class.sum(), _EXAMPLES_PER_NOISE_DRAW), dtype)
            for dtype in (np.intp, np.float32)
        )
        indices.ravel()[slots], weights.ravel()[slots] = (
            np.argsort(classes, kind="stable"),
            1,
        )

        noise = self._noise(
            np.repeat(np.arange(len(groups_per_class)), groups_per_class)
        )
        rows, gradient = self.model.contrastive_gradient(
            ngrams.take(indices, axis=0), weights, noise
        )
        self._squares[rows] = accumulator = (
            self._squares.take(rows, axis=0) + gradient**2
        )
        parameters = self.model.parameters
        parameters[rows] = parameters.take(
            rows, axis=0
        ) - self._rate * gradient / np.sqrt(accumulator)

    def learn(self, ngrams: np.ndarray) -> None:
        """Run one training pass over the n-grams, in random order."""
        remaining = ngrams.take(self._random.permutation(len(ngrams)), axis=0)
        while len(remaining):
            batch_size = min(
                max(int(self._seen * _BATCH_GROWTH), _SMALLEST_BATCH),
                _LARGEST_BATCH,
                len(remaining),
            )
            self._step(remaining[:batch_size])
            remaining, self._seen = remaining[batch_size:], self._seen + batch_size
