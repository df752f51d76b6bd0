"""A second-order factorization machine (Rendle, 2010) for sets of features.

The parameters are a matrix with a row per feature: its linear weight, then its factors. The
logit of a set is the sum of its weights plus the dot products of all pairs of its factors.
"""

from collections.abc import Sequence

import numpy as np

from quotemill.llm.batches import sizes_to_bounds, row_sums

# The L1 penalty per epoch is the gradient one sample can contribute, plus this many standard
# deviations of the gradient. Here and below, row 0 applies to weights and row 1 to factors.
_DEVIATIONS = np.float32([[2.0], [2.3]])
_LEARNING_RATE_SCALES = np.float32([[1.0], [0.3]])
_BIAS_LEARNING_RATE_SCALE = 3.0

# The initial magnitude at which the penalty is halved, so warm-started parameters barely shrink.
_SETTLED = np.float32([[0.3], [0.05]])

# A feature's perturbation has a standard deviation proportional to its weight, within these bounds.
_PERTURBATION_PER_WEIGHT = 3.0
_PERTURBATION_BOUNDS = 0.03, 0.5
_DIRECTIONS = 1 << 16

# Optimizer state per feature: sum of squared gradients, gradient variance, penalty discount,
# and then the FTRL linear term of each parameter.
_STATE_SPLIT_INDICES = 2, 4, 6


def _logits(feature_params: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each sample's logit from the parameters of its features."""
    sums = row_sums(feature_params, bounds)
    squares = row_sums(
        np.einsum("ij,ij->i", feature_params[:, 1:], feature_params[:, 1:]), bounds
    )
    return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def predict(
    parameters: np.ndarray, features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return P(label = 1) for each feature set in a ragged array. The last weight is the bias."""
    return _sigmoid(
        _logits(parameters[features], bounds).astype(float) + parameters[-1, 0]
    )


def _squared_norms(columns: np.ndarray) -> np.ndarray:
    """Return the squared norms of the weight and of the factors, given one column per feature."""
    return np.stack([columns[0] ** 2, np.einsum("ij,ij->j", columns[1:], columns[1:])])


def _scale_parameters(columns: np.ndarray, scales: np.ndarray) -> np.ndarray:
    return np.concatenate([columns[:1] * scales[0], columns[1:] * scales[1]])


def _inverse_learning_rate(grad_sq_sum: np.ndarray, learning_rate: float) -> np.ndarray:
    return (1 + np.sqrt(grad_sq_sum)) / (learning_rate * _LEARNING_RATE_SCALES)


def _init_state(parameters: np.ndarray, learning_rate: float) -> np.ndarray:
    """Build the optimizer state, one row per feature, to warm-start from ``parameters``."""
    nonzero = np.flatnonzero(parameters.any(axis=1))
    active_params = parameters[nonzero].T
    zeros = np.zeros((2, len(nonzero)))
    discount = np.sqrt(_squared_norms(active_params)) / _SETTLED
    linear_term = _scale_parameters(
        active_params, _inverse_learning_rate(zeros, learning_rate)
    )
    states = np.zeros(
        (len(parameters), _STATE_SPLIT_INDICES[-1] + len(active_params)), np.float32
    )
    states[nonzero] = np.concatenate([zeros, zeros, discount, linear_term]).T
    return states


def _solve_parameters(
    state: np.ndarray, epoch: int, learning_rate: float
) -> np.ndarray:
    """Compute the parameters from the optimizer state by soft-thresholding the linear term."""
    grad_sq_sum, variance, discount, linear_term = np.split(state, _STATE_SPLIT_INDICES)
    penalty = (epoch + _DEVIATIONS * np.sqrt(epoch * variance)) / (1 + discount)
    shrink_factor = 1 - penalty / np.maximum(
        np.sqrt(_squared_norms(linear_term)), penalty
    )
    return _scale_parameters(
        linear_term, shrink_factor / _inverse_learning_rate(grad_sq_sum, learning_rate)
    )


def _unique_with_inverse(
    values: np.ndarray, buffer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the inverse indices, using ``buffer`` as scratch space."""
    indices = np.arange(len(values), dtype=buffer.dtype)
    buffer[values] = indices
    representatives = buffer.take(values)
    unique_indices = np.flatnonzero(representatives == indices)
    indices[unique_indices] = np.arange(len(unique_indices))
    return values[unique_indices], indices.take(representatives).astype(np.intp)


def _gradient(
    factors: np.ndarray,
    features: np.ndarray,
    bounds: np.ndarray,
    scores: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of a batch's summed log loss and its variance, one column per feature."""

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        totals = np.bincount(
            features, np.repeat(values, np.diff(bounds)), factors.shape[1]
        )
        return totals.astype(np.float32)

    errors = scores - labels
    label_variances = scores * (1 - scores)
    factor_sums = [row_sums(factor.take(features), bounds) for factor in factors]
    gradient = np.stack([sum_by_feature(errors * slope) for slope in (1, *factor_sums)])
    gradient[1:] -= gradient[0] * factors
    factor_variances = np.maximum(label_variances, errors**2) * sum(
        slope**2 for slope in factor_sums
    )
    return gradient, np.stack(
        [sum_by_feature(label_variances), sum_by_feature(factor_variances)]
    )


def fit(
    parameters: np.ndarray,
    feature_sets: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    learning_rate: float,
    seed: int,
    batch_size: int = 256,
) -> np.ndarray:
    """Minimize the L1-regularized log loss with FTRL-Proximal (McMahan et al., 2013).

    Gradients are computed for the weight and the factors of every feature in a sample, and the
    penalty keeps each at zero while its gradient is indistinguishable from noise. All-zero factors
    have no gradient, so the first half of the steps evaluates it at randomly perturbed factors.
    This lets the model learn an interaction even if neither feature is predictive on its own.

    Every sample is visited at least once, in batches of at least ``batch_size`` if there are
    enough samples.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    batches = np.array_split(order, np.clip(len(labels) // batch_size, 1, steps))
    directions = rng.standard_normal((parameters.shape[1] - 1, _DIRECTIONS), np.float32)
    states = _init_state(parameters, learning_rate)
    buffer = np.empty(len(parameters), np.int32)
    bias = float(parameters[-1, 0])
    bias_grad_sq_sum = 0.0
    for step in range(steps):
        batch, epoch = batches[step % len(batches)], step // len(batches) + 1
        bounds = sizes_to_bounds([len(feature_sets[row]) for row in batch])
        unique_features, features = _unique_with_inverse(
            np.concatenate([feature_sets[row] for row in batch]), buffer
        )
        state = np.ascontiguousarray(states.take(unique_features, axis=0).T)
        batch_params = _solve_parameters(state, epoch, learning_rate)

        nonzero = np.flatnonzero(batch_params.any(axis=0).take(features))
        logits = _logits(
            batch_params.T[features[nonzero]], np.searchsorted(nonzero, bounds)
        )
        scores = _sigmoid(logits.astype(float) + bias)
        noise_std = np.clip(
            _PERTURBATION_PER_WEIGHT * np.abs(batch_params[0]), *_PERTURBATION_BOUNDS
        )
        noise_std *= max(0, 1 - 2 * step / steps)
        perturbed_factors = batch_params[1:] + noise_std * directions.take(
            unique_features % _DIRECTIONS, axis=1
        )
        gradient, batch_variance = _gradient(
            perturbed_factors, features, bounds, scores, labels[batch]
        )

        grad_sq_sum, variance, _, linear_term = np.split(state, _STATE_SPLIT_INDICES)
        prev_inverse_rate = _inverse_learning_rate(grad_sq_sum, learning_rate)
        grad_sq_sum += _squared_norms(gradient)
        variance += batch_variance
        linear_term += (
            _scale_parameters(
                batch_params,
                _inverse_learning_rate(grad_sq_sum, learning_rate) - prev_inverse_rate,
            )
            - gradient
        )
        states[unique_features] = state.T

        bias_gradient = (scores - labels[batch]).sum()
        bias_grad_sq_sum += bias_gradient**2
        bias -= (
            _BIAS_LEARNING_RATE_SCALE
            * learning_rate
            * bias_gradient
            / (1 + np.sqrt(bias_grad_sq_sum))
        )

    fitted = states[:, _STATE_SPLIT_INDICES[-1] :]
    for chunk in np.array_split(states, 64):
        chunk[:, _STATE_SPLIT_INDICES[-1] :] = _solve_parameters(
            chunk.T, epoch, learning_rate
        ).T
    fitted[-1, 0] = bias
    return fitted
