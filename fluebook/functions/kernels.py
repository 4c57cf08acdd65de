"""NumPy kernels for connected components and Huber regression, run on grouped data in tasks."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HUBER_TOLERANCE = 1e-5
# Enough iterations to reach the limit of double precision.
_MAX_BISECTIONS = 128


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of edges ``src[i]``-``dst[i]`` and the smallest node connected to each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]


def fit_huber_lines(years: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fit a Huber regression per row and return its delta, slope, intercept and loss.

    Both matrices must have the same shape. With the optimal intercept for each slope, the loss is
    convex in the slope, and the optimum lies between the minimum and maximum slope of consecutive
    points. Bisection stops once gradient times bracket width guarantees that the loss is within
    ``_HUBER_TOLERANCE`` of its minimum.
    """
    mean_year = years.mean(axis=1, keepdims=True)
    median_value = np.median(values, axis=1, keepdims=True)
    x, y = years - mean_year, values - median_value
    delta = np.maximum(1.0, 2 * np.median(np.abs(y), axis=1, keepdims=True))
    segment_slopes = np.diff(y) / np.diff(x)
    low = segment_slopes.min(axis=1)
    high = segment_slopes.max(axis=1)
    slope, centered_intercept, loss = np.zeros((3, len(y)))

    active = np.arange(len(y))
    for _ in range(_MAX_BISECTIONS):
        slope[active] = (low[active] + high[active]) / 2
        detrended = y[active] - slope[active, None] * x[active]
        centered_intercept[active] = _solve_huber_intercepts(detrended, delta[active])
        residual = detrended - centered_intercept[active, None]
        clipped_residual = np.clip(residual, -delta[active], delta[active])
        loss[active] = (clipped_residual * (residual - clipped_residual / 2)).sum(
            axis=1
        )
        neg_gradient = (clipped_residual * x[active]).sum(axis=1)
        low[active] = np.where(neg_gradient > 0, slope[active], low[active])
        high[active] = np.where(neg_gradient > 0, high[active], slope[active])
        loss_gap_bound = np.abs(neg_gradient) * (high[active] - low[active])
        active = active[
            loss_gap_bound > _HUBER_TOLERANCE * np.maximum(loss[active], 1.0)
        ]
        if not active.size:
            break
    intercept = median_value[:, 0] + centered_intercept - slope * mean_year[:, 0]
    return np.column_stack([delta[:, 0], slope, intercept, loss])


def _solve_huber_intercepts(values: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Solve each row for the intercept at which the residuals, clipped to ``delta``, sum to zero.

    The sum decreases piecewise linearly in the intercept, with breakpoints at ``value +/- delta``.
    """
    num_points = values.shape[1]
    breakpoints = np.concatenate([values - delta, values + delta], axis=1)
    order = np.argsort(breakpoints, axis=1)
    breakpoints = np.take_along_axis(breakpoints, order, axis=1)
    num_unclipped = np.cumsum(np.where(order < num_points, 1, -1), axis=1)[:, :-1]
    gradient = (
        np.cumsum(num_unclipped * np.diff(breakpoints), axis=1) - num_points * delta
    )
    row = np.arange(len(values))
    segment = np.argmax(gradient >= 0, axis=1)
    return breakpoints[row, segment + 1] - gradient[row, segment] / np.maximum(
        num_unclipped[row, segment], 1
    )
