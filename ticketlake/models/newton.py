"""Ridge regression on categorical terms using Newton's method, in a few passes over the data.

Tasks aggregate the loss, its gradient and its sparse Hessian, which has an entry for each pair of
co-occurring terms. The driver collects only these sums and computes a step by conjugate gradients.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TOLERANCE = 1e-3
_MAX_PASSES = 200


def solve(
    df: DataFrame, num_terms: int, bias: float, logistic: bool, prior_rows: float
) -> np.ndarray:
    """Fit term weights to predict ``label``, with a fixed ``bias`` and ``rows`` as sample weights.

    ``numbers`` must hold sorted term indices and have the same length in every row. Each weight is
    regularised toward zero as if ``prior_rows`` observations had shown no effect.
    """
    ridge = prior_rows * _loss(np.array(bias), 0.0, logistic)[2]
    weights = np.zeros(num_terms)
    step = np.zeros(num_terms)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        trial = weights + step
        row, column, sums = _aggregate_loss_derivatives(df, trial, bias, logistic)
        loss = sums[row == num_terms].sum() + ridge * (trial @ trial) / 2
        if loss > best_loss:
            step /= 2
        else:
            gradient = (
                np.bincount(row, sums * (column == num_terms))[:num_terms]
                + ridge * trial
            )
            hessian = (array[column < num_terms] for array in (row, column, sums))
            weights = trial
            best_loss = loss
            step = _conjugate_gradients(*hessian, ridge, -gradient)
        if np.abs(step).max() < _TOLERANCE:
            return weights + step
    raise ArithmeticError(f"the weights did not settle in {_MAX_PASSES} passes")


def _loss(
    score: np.ndarray, label: np.ndarray, logistic: bool
) -> tuple[np.ndarray, ...]:
    """Return the per-row loss and its first and second derivatives with respect to the score."""
    if not logistic:
        return (score - label) ** 2 / 2, score - label, np.ones_like(score)
    prob = np.exp(-np.logaddexp(0, -score))
    return np.logaddexp(0, score) - label * score, prob - label, prob * (1 - prob)


def _aggregate_loss_derivatives(
    df: DataFrame, weights: np.ndarray, bias: float, logistic: bool
) -> tuple:
    """Return the Hessian's upper triangle in COO format, plus a last column of gradient and loss."""
    num_terms = len(weights)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
            derivs = _loss(
                bias + weights[indices].sum(axis=1), batch["label"].to_numpy(), logistic
            )
            num_features = indices.shape[1]
            left, right = np.triu_indices(num_features + 1)
            augmented = np.c_[indices, np.full(len(batch), num_terms)].T
            deriv_order = np.sum([left < num_features, right < num_features], axis=0)
            values = np.array(derivs)[deriv_order] * batch["rows"].to_numpy()
            pair_keys = augmented[left] * (num_terms + 1) + augmented[right]
            entries, inverse = np.unique(pair_keys.ravel(), return_inverse=True)
            yield pa.record_batch(
                {"entry": entries, "value": np.bincount(inverse, values.ravel())}
            )

    totals = (
        df.mapInArrow(aggregate_batches, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    entries, sums = (column.to_numpy() for column in totals.toArrow().sort_by("entry"))
    return *np.divmod(entries, num_terms + 1), sums


def _conjugate_gradients(
    row: np.ndarray,
    column: np.ndarray,
    values: np.ndarray,
    ridge: float,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``(Hessian + ridge * I) x = rhs`` with a Jacobi (diagonal) preconditioner."""
    size = len(rhs)
    off_diagonal = values * (row != column)
    diagonal = np.bincount(row, values - off_diagonal, size) + ridge
    solution = np.zeros(size)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > 1e-20 * initial_error:
        matvec = diagonal * direction + np.bincount(
            row, off_diagonal * direction[column], size
        )
        matvec += np.bincount(column, off_diagonal * direction[row], size)
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
