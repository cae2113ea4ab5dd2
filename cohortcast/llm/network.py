"""A small two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
_STEPS = 1200
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Input noise regularizes the network to use many features, so a single outlier feature can't dominate.
_INPUT_NOISE = 0.4
_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Network:
    """A network with one ReLU hidden layer and a single output logit, calibrated by dividing by ``temperature``."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_calibrated_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Network:
    """Train a network on all rows and fit its temperature on out-of-fold logits.

    If either class is missing, the network predicts the smoothed positive rate for every input.
    """
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        log_odds = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        return Network(
            np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), log_odds
        )
    folds = np.empty(len(labels), np.int64)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % _CALIBRATION_FOLDS
    )
    oof_logits = np.empty(len(labels))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        oof_logits[is_holdout] = _train(
            features[~is_holdout], labels[~is_holdout], seed
        ).logits(features[is_holdout])
    return replace(
        _train(features, labels, seed), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature minimizing log loss. A weak prior around 1 stops it collapsing to 0 on separable data."""
    margins = np.where(labels == 1, logits, -logits)
    losses = [
        np.logaddexp(0, -margins / temperature).sum() + np.log(temperature) ** 2
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimize log loss with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    params = [
        rng.normal(0, 0.3 * n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = Network(*params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.98**step)
            / (1 - 0.9**step)
        )
        noisy_features = features[batch_indices] + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, n_features)
        )
        gradients = _gradients(network, noisy_features, labels[batch_indices])
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = network.hidden(features)
    errors = (
        sigmoid(hidden @ network.output_weights + network.output_bias) - labels
    ) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return [
        features.T @ hidden_errors + _WEIGHT_DECAY * network.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _WEIGHT_DECAY * network.output_weights,
        errors.sum(keepdims=True),
    ]
