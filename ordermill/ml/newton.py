"""Damped Newton optimizer for logistic regression with a small number of weights."""

import numpy as np

# Convergence requires the predicted loss reduction to be at most this fraction of the loss.
LOSS_TOLERANCE = 1e-10
# Each gradient component must also be at most this fraction of its summed absolute per-row contributions.
# Otherwise a single extreme outlier can stall the optimizer.
GRADIENT_TOLERANCE = 1e-5
# Floating-point sums depend on summation order, so ignore loss increases within this relative margin.
LOSS_MARGIN = 1e-9


class NewtonOptimizer:
    """Optimizer for the ``weights`` of one model, with the intercept last.

    If a step increases the loss, the warm start is considered poor and optimization restarts from zero, where
    the sigmoid is not saturated for any row. After that, such a step is halved until it reduces the loss.
    """

    def __init__(self, start: np.ndarray, c: float):
        self.weights = self._accepted = start
        self.converged = False
        self._accepted_loss = np.inf
        self._guessed = start.any()
        self._penalty = np.append(np.full(len(start) - 1, 1 / c), 0)

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        gradient_scale: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        """Take one step, given the summed log loss, gradient and Hessian at the current weights.

        ``gradient_scale`` is the sum of the absolute per-row gradient contributions.
        """
        loss += self._penalty @ self.weights**2 / 2
        if not loss <= self._accepted_loss * (1 + LOSS_MARGIN):
            self._retreat()
            return
        gradient = gradient + self._penalty * self.weights
        hessian = hessian + np.diag(self._penalty)
        # Order counts and revenues differ by orders of magnitude; a unit diagonal keeps the system well conditioned.
        scale = np.sqrt(np.diag(hessian).clip(min=np.finfo(float).tiny))
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        self._accepted, self._accepted_loss = self.weights, loss
        self.weights = self.weights - step
        self.converged = gradient @ step <= LOSS_TOLERANCE * loss and all(
            abs(gradient) <= GRADIENT_TOLERANCE * gradient_scale
        )
        if not np.isfinite(step).all():
            self._retreat()

    def _retreat(self) -> None:
        if self._guessed:
            self.weights, self._accepted_loss, self._guessed = (
                np.zeros(len(self.weights)),
                np.inf,
                False,
            )
        else:
            self.weights = (self.weights + self._accepted) / 2


def compute_initial_weights(
    centroids: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    c: float,
    max_iterations: int,
) -> np.ndarray:
    """Fit warm-start weights on the bin ``centroids`` of a coarse histogram, weighted by ``counts``."""
    signed_features = np.column_stack([centroids, np.ones(len(labels))]) * (
        2 * labels[:, None] - 1
    )
    optimizer = NewtonOptimizer(np.zeros(signed_features.shape[1]), c)
    for _ in range(max_iterations):
        margins = signed_features @ optimizer.weights
        losses = np.logaddexp(0, -margins)
        residuals = counts * np.exp(-np.logaddexp(0, margins))
        hessian = signed_features.T * residuals * np.exp(-losses) @ signed_features
        optimizer.advance(
            counts @ losses,
            -residuals @ signed_features,
            residuals @ abs(signed_features),
            hessian,
        )
        if optimizer.converged:
            break
    return optimizer.weights
