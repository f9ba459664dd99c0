"""A two-layer binary classifier with temperature scaling (Guo et al., "On Calibration of Modern Networks")."""

from dataclasses import dataclass

import numpy as np

from barhouse.llm.training import Adam, sigmoid

_HIDDEN_UNITS, _STEPS, _BATCH_ROWS = 48, 3000, 128
_RATE, _WEIGHT_DECAY = 3e-3, 1e-3
_CALIBRATION_SHARE = 5


@dataclass
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and uncalibrated logit for each row."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = np.clip((features - self.centre) / self.scale, -6, 6)
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.forward(features)[2] / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on 80% of the rows and calibrate the temperature on the rest. With no rows, all scores are 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
    weights = [
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    calibration_idx, train_idx = np.split(
        rng.permutation(len(labels)), [len(labels) // _CALIBRATION_SHARE]
    )
    network = Network(
        features.mean(axis=0, dtype=np.float64), features.std(axis=0) + 1e-3, weights
    )
    optimiser = Adam(weights)
    for step in range(_STEPS):
        batch_idx = rng.choice(train_idx, _BATCH_ROWS)
        inputs, hidden, logits = network.forward(features[batch_idx])
        grad_logits = (sigmoid(logits) - labels[batch_idx]) / len(batch_idx)
        grad_hidden = np.outer(grad_logits, weights[2]) * (hidden > 0)
        gradients = [
            inputs.T @ grad_hidden + _WEIGHT_DECAY * weights[0],
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * weights[2],
            grad_logits.sum(keepdims=True),
        ]
        optimiser.step(gradients, _RATE * (1 - step / _STEPS))
    network.temperature = fit_temperature(
        network.forward(features[calibration_idx])[2], labels[calibration_idx]
    )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search [1/8, 8] for the temperature that minimises log loss. Return 1 if there are no rows.

    Labels use add-one smoothing, so a perfectly classified sample does not make the model overconfident.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    temperatures = np.geomspace(1 / 8, 8, 241)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
