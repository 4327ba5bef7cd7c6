"""A lightweight document quality classifier based on language-agnostic text statistics."""

import math
import string
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import zstandard

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@\\^_`{|}~",
    bytes(range(128, 256)),
)
_MEMBERSHIP = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)

FEATURE_COUNT = 5 + len(_BYTE_CLASSES)

_KNOT_QUANTILES = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98)
_NEWTON_STEPS = 50


def extract_text_features(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float] | None:
    """Extract word count, word length, three repetition metrics and byte class frequencies, or None for blank text."""
    words = text.lower().split()
    if not words:
        return None
    class_frequencies = (
        _MEMBERSHIP
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        len(set(words)) / len(words),
        sum(map(eq, words, islice(words, 1, None))) / len(words),
        min(1.0, len(compressor.compress(text)) / len(text)),
        *np.sqrt(class_frequencies).tolist(),
    ]


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression with a piecewise linear spline for each feature."""

    centre: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    prior_log_odds: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> "TextClassifier":
        """Fit to labels in [0, 1] by Newton's method. With fewer than two distinct labels, ``evidence`` is always 0."""
        if len(np.unique(labels)) < 2:
            num_features = features.shape[1]
            return cls(
                np.zeros(num_features),
                np.ones(num_features),
                np.zeros((0, num_features)),
                np.zeros(1 + num_features),
                0.0,
            )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.01)
        scaled = (features - mean) / std
        knots = np.quantile(scaled, _KNOT_QUANTILES, axis=0)
        weights = _fit_logistic_weights(
            _build_design_matrix(scaled, knots), labels, l2_penalty
        )
        return cls(
            mean, std, knots, weights, math.log(labels.mean() / (1 - labels.mean()))
        )

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return log likelihood ratios of high to low quality: the predicted log odds minus the training prior."""
        return (
            _build_design_matrix((features - self.centre) / self.spread, self.knots)
            @ self.weights
            - self.prior_log_odds
        )


def _build_design_matrix(scaled: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            np.ones((len(scaled), 1)),
            scaled,
            *(np.maximum(scaled - knot, 0) for knot in knots),
        ]
    )


def _fit_logistic_weights(
    design: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - l2_penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights
