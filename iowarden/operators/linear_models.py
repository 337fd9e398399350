"""Fit MLlib's linear classifiers to large tables in few passes, producing MLlib models.

The objective matches MLlib's: the mean loss plus a penalty on the coefficients of the standardised
features. MLlib aggregates only gradients and needs up to several hundred passes per parameter
combination. With few features the Hessian adds little cost, so this module uses Newton's method
and shares each pass over the data across all combinations in a grid search.
"""

import math
import pickle
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml import classification as ml
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession

from iowarden.functions.blocks import Block, split_into_blocks
from iowarden.functions.linear_losses import (
    hinge,
    logistic,
    loss_sums,
    merge_moments,
    moments,
)
from iowarden.operators.matrices import Scorer, iter_matrices
from iowarden.operators.tree_models import load_model_from_tables

MAX_FEATURES = 64
ROWS_PER_BLOCK = 40_000
# Above this many tasks, partial sums are first merged on the executors with treeReduce.
MAX_COLLECTED_TASKS = 500
# Sample size for warm-starting an SVM, used when the table is several times larger. The warm start
# saves passes; the solver still converges to the optimum of the full dataset.
PILOT_ROWS = 100_000
MIN_WARM_START_STRIDE = 4
MIN_WARM_START_ROWS_PER_CLASS = 100

_SUPPORTED_PARAMS = {"regParam", "elasticNetParam", "maxIter", "family"}
_STEP_SIZES = 3.0 ** -np.arange(20)
_SUFFICIENT_DECREASE = 1e-4
_SMOOTHING_DECAY_FACTOR = 4
_WARM_START_SMOOTHING_WIDTH = _SMOOTHING_DECAY_FACTOR**-4.0
_MAX_SWEEPS = 1_000


@dataclass(frozen=True)
class LinearFit:
    """A fitted model on the original feature scale, with its initial and per-iteration objective."""

    coefficients: np.ndarray
    intercept: float
    losses: list[float]


def can_fit_linear(classifier: ml.Classifier, n_features: int) -> bool:
    """Return whether ``fit_linear`` supports every parameter set on ``classifier``."""
    explicit_params = {
        param.name for param in classifier.params if classifier.isSet(param)
    }
    return (
        type(classifier) in (ml.LogisticRegression, ml.LinearSVC)
        and explicit_params <= _SUPPORTED_PARAMS
        and n_features <= MAX_FEATURES
        and classifier.getRegParam() > 0
        and classifier.getMaxIter() > 0
        and 0 <= _l1_ratio(classifier) <= 1
        and (
            "family" not in explicit_params
            or classifier.getFamily() in ("auto", "binomial")
        )
    )


def fit_linear(
    classifiers: Sequence[ml.Classifier],
    rows: DataFrame,
    features: Sequence[str],
    prior_odds: float,
) -> list[LinearFit]:
    """Fit classifiers of the same type to ``rows``, given the ``prior_odds`` of label 1."""
    is_svm = isinstance(classifiers[0], ml.LinearSVC)
    initial_point = np.append(
        np.zeros(len(features)), 0 if is_svm else math.log(prior_odds)
    )
    initial_states = [(initial_point, 1.0)] * len(classifiers)
    cached_rdd = _build_feature_blocks(rows, features).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        blocks = cached_rdd.map(lambda fields: Block(*fields))
        n_rows, means, sum_sq_dev = blocks.map(moments).reduce(merge_moments)
        scales = np.sqrt((n_rows - 1) / np.where(sum_sq_dev > 0, sum_sq_dev, np.inf))
        loss_sums_fn = partial(
            loss_sums, means=means, scales=scales, loss=hinge if is_svm else logistic
        )
        if is_svm and n_rows >= MIN_WARM_START_STRIDE * PILOT_ROWS:
            initial_states = _compute_warm_starts(
                classifiers, initial_states, blocks, n_rows // PILOT_ROWS, loss_sums_fn
            )
        solutions = _minimize_losses(
            classifiers,
            initial_states,
            lambda **kwargs: _total(blocks.map(partial(loss_sums_fn, **kwargs)))
            / n_rows,
        )
    finally:
        cached_rdd.unpersist()
    return [
        LinearFit(
            weights := point[:-1] * scales, float(point[-1] - weights @ means), losses
        )
        for point, losses in solutions
    ]


def make_linear_scorer(fits: Sequence[LinearFit]) -> Scorer:
    """Build a scorer that returns raw margins, which rank rows the same way as probabilities."""
    weights = np.array([fit.coefficients for fit in fits])
    intercepts = np.array([[fit.intercept] for fit in fits])

    def score(values: np.ndarray) -> np.ndarray:
        # Avoid matrix multiplication: it may round identical rows differently and break score ties.
        margins = np.zeros((len(weights), values.shape[1]))
        for model_idx, feature_idx in zip(*np.nonzero(weights)):
            margins[model_idx] += weights[model_idx, feature_idx] * values[feature_idx]
        return margins + intercepts

    return score


def build_linear_model(
    spark: SparkSession, classifier: ml.Classifier, fit: LinearFit
) -> Model:
    """Build an MLlib model from ``fit``, with ``objective_history`` instead of a training summary."""
    weights = fit.coefficients
    if isinstance(classifier, ml.LinearSVC):
        model_class = ml.LinearSVCModel
        model_data = Row(coefficients=DenseVector(weights), intercept=fit.intercept)
    else:
        model_class = ml.LogisticRegressionModel
        model_data = Row(
            numClasses=2,
            numFeatures=len(weights),
            interceptVector=DenseVector([fit.intercept]),
            coefficientMatrix=DenseMatrix(1, len(weights), weights, isTransposed=True),
            isMultinomial=False,
        )
    model_df = spark.createDataFrame(spark.sparkContext.parallelize([model_data], 1))
    int_casts = {
        name: model_df[name].cast("int")
        for name, dtype in model_df.dtypes
        if dtype == "bigint"
    }
    model = load_model_from_tables(
        spark, model_class, classifier, {"data": model_df.withColumns(int_casts)}
    )
    model.objective_history = fit.losses
    return model


def _build_feature_blocks(rows: DataFrame, features: Sequence[str]) -> RDD:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, labels in iter_matrices(batches, features):
            for block in split_into_blocks(ROWS_PER_BLOCK, values, labels):
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    encoded_df = rows.select(*features, "label").mapInArrow(encode, "block binary")
    return encoded_df.rdd.map(lambda row: pickle.loads(row.block))


def _total(parts: RDD) -> np.ndarray:
    use_tree_reduce = parts.getNumPartitions() > MAX_COLLECTED_TASKS
    return parts.treeReduce(np.add) if use_tree_reduce else parts.reduce(np.add)


def _l1_ratio(classifier: ml.Classifier) -> float:
    return (
        0.0 if isinstance(classifier, ml.LinearSVC) else classifier.getElasticNetParam()
    )


def _minimize_losses(
    classifiers: Sequence[ml.Classifier],
    initial_states: Sequence[tuple],
    mean_loss_fn: Callable,
) -> list[tuple]:
    """Return each classifier's solution and loss history; solvers share each ``mean_loss_fn`` call."""
    solvers = [
        _newton_descent(classifier, *state)
        for classifier, state in zip(classifiers, initial_states)
    ]
    pending = dict(enumerate(map(next, solvers)))
    solutions = {}
    while pending:
        points, widths = map(np.array, zip(*pending.values()))
        for idx, loss_stats in zip(
            list(pending), mean_loss_fn(points=points, widths=widths)
        ):
            try:
                pending[idx] = solvers[idx].send(loss_stats)
            except StopIteration as stop:
                del pending[idx]
                solutions[idx] = stop.value
    return [solutions[idx] for idx in range(len(classifiers))]


def _compute_warm_starts(
    classifiers: Sequence[ml.Classifier],
    initial_states: Sequence[tuple],
    blocks: RDD,
    stride: int,
    loss_sums_fn: Callable,
) -> Sequence[tuple]:
    """Replace each initial state with the optimum on every ``stride``-th row, if that converges."""

    def subsample(block: Block) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(stride // 2, None, stride)
        varying_values = block.columns[:, row_slice][block.source]
        values = np.where(
            block.source[:, None] >= 0, varying_values, block.first[:, None]
        )
        return values, block.labels[row_slice]

    values, labels = map(np.hstack, zip(*blocks.map(subsample).collect()))
    if np.bincount(labels, minlength=2).min() < MIN_WARM_START_ROWS_PER_CLASS:
        return initial_states
    sample_blocks = [
        Block(*fields) for fields in split_into_blocks(ROWS_PER_BLOCK, values, labels)
    ]
    solutions = _minimize_losses(
        classifiers,
        initial_states,
        lambda **kwargs: sum(loss_sums_fn(block, **kwargs) for block in sample_blocks)
        / len(labels),
    )
    return [
        (
            (point, _WARM_START_SMOOTHING_WIDTH)
            if len(losses) <= classifier.getMaxIter() / 2
            else state
        )
        for classifier, state, (point, losses) in zip(
            classifiers, initial_states, solutions
        )
    ]


def _newton_descent(
    classifier: ml.Classifier, point: np.ndarray, smoothing_width: float
) -> Generator[tuple, np.ndarray, tuple]:
    """Run Newton's method, yielding (point, smoothing width) and receiving the mean ``loss_sums``.

    The hinge loss smoothing is reduced progressively until its error is within the tolerance.
    """
    reg_strength = classifier.getRegParam() * np.append(np.ones(len(point) - 1), 0)
    l1 = reg_strength * _l1_ratio(classifier)
    l2 = reg_strength * (1 - _l1_ratio(classifier))

    def penalty(weights: np.ndarray) -> float:
        return l1 @ np.abs(weights) + l2 @ weights**2 / 2

    loss_stats = yield point, smoothing_width
    losses = [float(loss_stats[0] + penalty(point))]
    while len(losses) <= classifier.getMaxIter():
        (_, smoothed_loss, smoothing_gap), gradient, hessian = np.split(
            loss_stats, [3, 3 + len(point)]
        )
        gradient = gradient + l2 * point
        hessian = hessian.reshape(len(point), -1) + np.diag(l2)
        step = _newton_step(point, gradient, hessian, l1)
        expected_decrease = (
            l1 @ (np.abs(point) - np.abs(point + step)) - gradient @ step
        )
        tolerance = classifier.getTol() * losses[-1]
        # Use a tighter tolerance, as coefficient error scales with the square root of objective error.
        if smoothing_gap <= tolerance and expected_decrease <= tolerance / 100:
            break
        if smoothing_gap > max(expected_decrease, tolerance):
            smoothing_width /= _SMOOTHING_DECAY_FACTOR
        current_objective = smoothed_loss + penalty(point)
        for step_size in _STEP_SIZES:
            candidate = point + step_size * step
            loss_stats = yield candidate, smoothing_width
            if (
                loss_stats[1] + penalty(candidate)
                <= current_objective
                - _SUFFICIENT_DECREASE * step_size * expected_decrease
            ):
                break
        else:
            break
        point = candidate
        losses.append(float(loss_stats[0] + penalty(point)))
    return point, losses


def _newton_step(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the quadratic model, via coordinate descent under an L1 penalty."""
    if not l1.any():
        return -np.linalg.solve(hessian, gradient)
    step = np.zeros_like(point)
    for _ in range(_MAX_SWEEPS):
        prev_step = step.copy()
        for j in np.flatnonzero(hessian.diagonal() > 0):
            rho = hessian[j, j] * (point[j] + step[j]) - gradient[j] - hessian[j] @ step
            step[j] = (
                math.copysign(max(abs(rho) - l1[j], 0), rho) / hessian[j, j] - point[j]
            )
        if np.abs(step - prev_step).max() <= 1e-6 * np.abs(step).max() + 1e-14:
            break
    return step
