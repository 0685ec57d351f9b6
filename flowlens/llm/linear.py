"""Calibrated logistic regression on sparse binary features, fitted to a bounded sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.ragged import Ragged

# Minimum likelihood-ratio statistic for selecting a feature, corresponding to p = 0.0001.
_MIN_EVIDENCE = 15.1
_MIN_LOG_RATIO = 0.7
_NUM_ITERATIONS = 150
_L2_PENALTY = 1.0


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5)))


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier whose log-odds are ``bias`` plus the weights of the ``features`` present in a row."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: Ragged, labels: np.ndarray) -> "LinearModel":
        """Fit on the features that differ significantly between classes, to avoid overfitting to rare
        words. Each feature is scaled by its log count ratio, which favours the most discriminative ones.
        """
        features, log_ratios = _select_discriminative_features(rows, labels)
        encoded = _to_feature_indices(rows, features)
        row_indices = encoded.rows()
        col_indices = encoded.values
        # The last parameter is the bias. Step sizes grow while a gradient keeps its sign (Rprop).
        parameters = np.append(np.zeros(len(features)), prior_log_odds(labels))
        step_sizes = np.full(len(parameters), 0.01)
        prev_signs = np.zeros(len(parameters))
        for _ in range(_NUM_ITERATIONS if len(features) else 0):
            log_odds = (
                encoded.with_values((parameters[:-1] * log_ratios)[col_indices]).sums()
                + parameters[-1]
            )
            errors = probability(log_odds) - labels
            gradient = (
                np.bincount(col_indices, errors[row_indices], len(features))
                * log_ratios
                + _L2_PENALTY * parameters[:-1]
            )
            signs = np.sign(np.append(gradient, errors.sum()))
            sign_agreement = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
                0.5,
            )
            prev_signs = np.where(sign_agreement < 0, 0.0, signs)
            parameters -= prev_signs * step_sizes
        return cls(features, parameters[:-1] * log_ratios, float(parameters[-1]))

    def log_odds(self, rows: Ragged) -> np.ndarray:
        encoded = _to_feature_indices(rows, self.features)
        return encoded.with_values(self.weights[encoded.values]).sums() + self.bias

    def calibrated(self, rows: Ragged, labels: np.ndarray) -> "LinearModel":
        """Return a model calibrated on held-out rows with Platt scaling.

        The scaling is regularized towards the identity, so a small sample has little effect.
        """
        inputs = np.stack([self.log_odds(rows), np.ones(len(rows))], axis=1)
        identity = np.array([1.0, 0.0])
        scaling = identity.copy()
        for _ in range(_NUM_ITERATIONS):
            log_odds = inputs @ scaling
            # Using an upper bound on the Hessian makes every step reduce the loss, unlike a plain Newton step.
            magnitude = np.maximum(np.abs(log_odds), 1e-6)
            hessian_bound = inputs.T * (
                np.tanh(magnitude / 2) / (2 * magnitude)
            ) @ inputs + _L2_PENALTY * np.eye(2)
            gradient = inputs.T @ (probability(log_odds) - labels) + _L2_PENALTY * (
                scaling - identity
            )
            scaling -= np.linalg.solve(hessian_bound, gradient)
        slope, intercept = scaling
        return LinearModel(
            self.features, self.weights * slope, float(self.bias * slope + intercept)
        )


def _to_feature_indices(rows: Ragged, features: np.ndarray) -> Ragged:
    """Map each row's features to indices into the sorted ``features`` array, dropping unknown features."""
    known = rows.where(
        np.asarray(pc.is_in(pa.array(rows.values), value_set=pa.array(features)))
    )
    return known.with_values(np.searchsorted(features, known.values))


def _select_discriminative_features(
    rows: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative features that occur in at least two rows, and their log count ratios."""
    all_values = np.sort(rows.values)
    positive_values = rows.values[np.repeat(labels, rows.lengths)]
    positive_values.sort()
    is_repeat = all_values[1:] == all_values[:-1]
    features = all_values[1:][is_repeat & np.diff(is_repeat, prepend=False)]
    total_counts, positive_counts = (
        np.searchsorted(values, features, "right") - np.searchsorted(values, features)
        for values in (all_values, positive_values)
    )
    counts = np.stack([positive_counts, total_counts - positive_counts])
    class_sizes = np.array([[labels.sum()], [(~labels).sum()]])
    overall_rates = (total_counts + 0.5) / (len(labels) + 1)
    # Smooth by adding one pseudo-observation per class at the feature's overall rate.
    rates = (counts + overall_rates) / (class_sizes + 1)
    gain = counts * np.log(rates / overall_rates) + (class_sizes - counts) * np.log(
        (1 - rates) / (1 - overall_rates)
    )
    rate_floor = 1 / (class_sizes.min() + 1)
    log_ratios = np.log((rates[0] + rate_floor) / (rates[1] + rate_floor))
    selected = np.flatnonzero(
        (2 * gain.sum(axis=0) >= _MIN_EVIDENCE) & (np.abs(log_ratios) >= _MIN_LOG_RATIO)
    )
    return features[selected], log_ratios[selected]
