"""Aggregation of the loss, gradient and Hessian of linear models over a block of rows.

A point is a parameter vector: the coefficients of the standardised features, then the intercept.
"""

from collections.abc import Callable

import numpy as np

from iowarden.functions.blocks import Block

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
ROWS_PER_SLICE = 4_000


def moments(block: Block) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each feature's mean and sum of squared deviations."""
    n_rows = len(block.labels)
    is_varying = block.source >= 0
    means = np.where(is_varying, block.columns.mean(axis=1)[block.source], block.first)
    return (
        n_rows,
        means,
        np.where(is_varying, n_rows * block.columns.var(axis=1)[block.source], 0),
    )


def merge_moments(one: tuple, other: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge the ``moments`` of two sets of rows."""
    n_rows = one[0] + other[0]
    delta = other[1] - one[1]
    weight = other[0] / n_rows
    return (
        n_rows,
        one[1] + weight * delta,
        one[2] + other[2] + one[0] * weight * delta**2,
    )


def logistic(margins: np.ndarray, _: np.ndarray) -> tuple:
    """Compute the logistic loss in the same format as ``hinge``; it needs no smoothing."""
    odds = np.exp(-np.abs(margins))
    loss = np.log1p(odds).sum(axis=1) - np.minimum(margins, 0).sum(axis=1)
    max_prob = 1 / (1 + odds)
    slopes = np.copysign(max_prob - 0.5, margins) - 0.5
    return (loss, loss, np.zeros_like(loss)), slopes, odds * max_prob**2


def hinge(margins: np.ndarray, widths: np.ndarray) -> tuple:
    """Compute the hinge loss of ``margins``, shaped (model, row), smoothed over ``widths``.

    Returns three sums per model: the exact loss, the smoothed loss, and the duality gap, which
    bounds the smoothing error at the smoothed optimum. These are followed by the first and second
    derivatives for each row.
    """
    slack = 1 - margins
    squared_widths = widths[:, None] ** 2
    norm = np.sqrt(slack**2 + squared_widths)
    inv_norm = 1 / norm
    slopes = -0.5 - 0.5 * slack * inv_norm
    loss = np.maximum(slack, 0).sum(axis=1)
    smoothed_loss = (slack + norm).sum(axis=1) / 2
    duality_gap = loss + (slopes * slack).sum(axis=1)
    return (
        (loss, smoothed_loss, duality_gap),
        slopes,
        squared_widths / 2 * inv_norm * inv_norm**2,
    )


def loss_sums(
    block: Block,
    means: np.ndarray,
    scales: np.ndarray,
    loss: Callable,
    points: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Return one row per point: the three ``loss`` sums, the gradient and the flattened Hessian."""
    n_dims = len(block.columns) + 1
    varying_features = np.flatnonzero(block.source >= 0)
    # Standardised features are linear combinations of the block's columns and a column of ones.
    transform = np.zeros((len(means) + 1, n_dims))
    transform[varying_features, block.source[varying_features]] = scales[
        varying_features
    ]
    transform[:, -1] = np.append((block.first - means) * scales, 1)
    weights = points @ transform
    totals, gradients, hessians = (
        np.zeros((len(points), *shape)) for shape in ((3,), (n_dims,), (n_dims, n_dims))
    )
    for start in range(0, len(block.labels), ROWS_PER_SLICE):
        rows = slice(start, start + ROWS_PER_SLICE)
        signs = 2.0 * block.labels[rows] - 1
        design = np.ones((n_dims, len(signs)))
        np.subtract(block.columns[:, rows], block.columns[:, :1], out=design[:-1])
        design *= signs
        sums, slopes, curvatures = loss(weights @ design, widths)
        totals += np.transpose(sums)
        gradients += slopes @ design.T
        for hessian, curvature in zip(hessians, curvatures):
            hessian += (design * curvature) @ design.T
    hessians = (transform @ hessians @ transform.T).reshape(len(points), -1)
    return np.hstack([totals, gradients @ transform.T, hessians])
