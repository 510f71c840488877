"""Linear support vector machine training and probability calibration."""

import numpy as np

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-4

# L2 penalty on the logistic coefficients, which keeps them finite when the classes are separable.
_L2_REGULARIZATION = 0.1


def fit_svm(
    features: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared L2 norm plus ``cost`` times the squared hinge loss.

    Rows with sign 0 are ignored. Each Newton step solves exactly for the rows inside the margin (Keerthi and DeCoste,
    "A modified finite Newton method for fast solution of large scale linear SVMs", 2005).
    """

    def hinge_losses(coef: np.ndarray) -> np.ndarray:
        return np.maximum(
            0,
            np.abs(signs)
            - signs * (features @ coef[:-1].astype(features.dtype) + coef[-1]),
        )

    def loss(coef: np.ndarray) -> float:
        return coef[:-1] @ coef[:-1] + cost * np.square(hinge_losses(coef)).sum()

    coef = np.append(np.zeros(features.shape[1]), -1)
    for _ in range(_MAX_ITERATIONS):
        in_margin = hinge_losses(coef) > 0
        previous_loss = loss(coef)
        support = np.column_stack(
            [features[in_margin], np.ones(in_margin.sum(), features.dtype)]
        )
        hessian = support.T @ support + np.diag(
            np.append(np.full(features.shape[1], 1 / cost), _CONVERGENCE_TOLERANCE)
        )
        step = (
            np.linalg.solve(hessian, signs[in_margin].astype(features.dtype) @ support)
            - coef
        )
        coef = min((coef + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(coef) > (1 - _CONVERGENCE_TOLERANCE) * previous_loss:
            break
    return coef[:-1], float(coef[-1])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression and return its non-negative coefficients followed by the intercept (Platt, 1999)."""
    features = np.column_stack([features, np.ones(len(features))])
    while True:
        coef = np.zeros(features.shape[1])
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(features @ coef)
            hessian = features.T * (
                weights * probs * (1 - probs)
            ) @ features + _L2_REGULARIZATION * np.eye(len(coef))
            coef -= (
                np.linalg.solve(
                    hessian,
                    weights * (probs - labels) @ features + _L2_REGULARIZATION * coef,
                )
                / 2
            )
        if coef[:-1].min() >= 0:
            return coef
        features[:, coef[:-1].argmin()] = 0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
