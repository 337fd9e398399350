"""Logistic regression on sparse hashed features.

Feature selection runs in Spark, and a model uses every selected feature; only the sample size
bounds training memory. Each feature is scaled by its naive Bayes log-count ratio (Wang and
Manning, 2012), so a few discriminative words can determine the prediction even in a long text.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.llm.tasks import allocate_scratch_array
from iowarden.sources.sinks import materialize

# Minimum G-statistic for a feature to be selected, corresponding to p = 0.001.
MIN_FEATURE_SCORE = 10.8
L2_PENALTY = 1.0
N_STEPS = 200
N_THREADS = 6
# Log odds assigned to a class with no training examples.
ALWAYS_NEGATIVE_LOGIT = -30.0

# Kept small because each thread retains the memory of the largest batch it has processed.
_EXAMPLES_PER_BATCH = 128


class SparseExamples(NamedTuple):
    """Texts as flattened feature sets: example i has the next ``counts[i]`` of ``features``."""

    features: np.ndarray
    counts: np.ndarray
    # Additional dense inputs, one row per example.
    inputs: np.ndarray

    def select(self, mask: np.ndarray) -> Self:
        """Return the examples selected by ``mask``."""
        features = self.features[np.repeat(mask, self.counts)]
        return self._make((features, self.counts[mask], self.inputs[mask]))

    def blocks(self, mask: np.ndarray) -> Iterator[tuple[slice, Self]]:
        """Yield batches of the examples selected by ``mask``, each with its slice of the selection."""
        offsets = np.append(0, np.cumsum(self.counts))
        selected_rows = np.flatnonzero(mask)
        for start in range(0, len(selected_rows), _EXAMPLES_PER_BATCH):
            rows = selected_rows[start : start + _EXAMPLES_PER_BATCH]
            span = slice(rows[0], rows[-1] + 1)
            features = self.features[offsets[span.start] : offsets[span.stop]]
            span_examples = self._make((features, self.counts[span], self.inputs[span]))
            yield slice(start, start + len(rows)), span_examples.select(mask[span])

    def with_input(self, values: np.ndarray) -> Self:
        """Return the examples with ``values`` appended as a dense input column."""
        return self._replace(inputs=np.column_stack([self.inputs, values]))

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the example and feature indices of each occurrence of the sorted ``features``."""
        positions = np.flatnonzero(np.isin(self.features, features, kind="table"))
        rows = np.searchsorted(np.cumsum(self.counts), positions, side="right")
        return rows, np.searchsorted(features, self.features[positions])


class SelectedFeatures(NamedTuple):
    """A model's features in ascending order, with their log-count ratios between the classes."""

    features: np.ndarray
    scales: np.ndarray


class Logistic(NamedTuple):
    """A fitted model: sorted ``features``, their weights, dense input weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    def predict(self, examples: SparseExamples) -> np.ndarray:
        """Return each example's probability of class 1."""
        sparse_margins = np.zeros(len(examples.counts))
        for batch_slice, batch in examples.blocks(np.ones(len(sparse_margins), bool)):
            rows, columns = batch.find(self.features)
            sparse_margins[batch_slice] = np.bincount(
                rows, self.weights[columns], len(batch.counts)
            )
        return _sigmoid(
            sparse_margins + examples.inputs @ self.input_weights + self.intercept
        )


def select_features(examples: DataFrame, n_models: int) -> list[SelectedFeatures]:
    """Select the ``features`` that pass a G-test for each model, using one shared aggregation.

    The ``targets`` array holds an example's class for each model, or null to exclude it there.
    """
    models, classes = range(n_models), (0, 1)
    class_counts = (
        F.array(*(F.count_if(F.col("targets")[m] == c) for c in classes))
        for m in models
    )
    counts = F.array(*class_counts).alias("counts")
    totals = F.lit(examples.agg(counts).first()[0])[F.col("model")]
    observed = F.col("seen")
    n_observed = F.col("seen")[0] + F.col("seen")[1]
    priors = [F.try_divide(totals[c], totals[0] + totals[1]) for c in classes]
    log_ratios = (
        F.log(F.try_divide(observed[c], priors[c] * n_observed)) for c in classes
    )
    g_statistic = 2 * sum(
        observed[c] * F.zeroifnull(log_ratio) for c, log_ratio in enumerate(log_ratios)
    )
    negative, positive = (F.try_divide(observed[c], priors[c]) + 1 for c in classes)
    selected_df = materialize(
        examples.select("targets", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(counts)
        .select("feature", F.posexplode("counts").alias("model", "seen"))
        .withColumns({"evidence": g_statistic, "scale": F.log(positive / negative)})
        .where(F.col("evidence") >= MIN_FEATURE_SCORE)
        .select("model", "feature", "scale"),
        "telling-features",
    )
    selected_pdf = selected_df.toArrow().to_pandas()
    per_model = (
        selected_pdf[selected_pdf.model == m].sort_values("feature") for m in models
    )
    return [
        SelectedFeatures(pdf.feature.to_numpy(), pdf.scale.to_numpy())
        for pdf in per_model
    ]


def fit_logistic(
    examples: SparseExamples, targets: np.ndarray, selected_features: SelectedFeatures
) -> Logistic:
    """Fit an L2-regularized logistic regression on the examples whose target is 0 or 1."""
    is_labelled = (targets == 0) | (targets == 1)
    inputs, targets = examples.inputs[is_labelled], targets[is_labelled]
    n_rows, n_inputs = inputs.shape
    if not targets.any() or targets.all():
        intercept = -ALWAYS_NEGATIVE_LOGIT if targets.any() else ALWAYS_NEGATIVE_LOGIT
        return Logistic(
            np.zeros(0, np.int32), np.zeros(0), np.zeros(n_inputs), intercept
        )
    features, scales = selected_features
    # Store each occurrence's column index in the smallest dtype; wider arrays last only one batch.
    batches = []
    scratch = allocate_scratch_array(
        len(examples.features), np.min_scalar_type(len(features))
    )
    for batch_slice, batch in examples.blocks(is_labelled):
        rows, columns = batch.find(features)
        counts = np.bincount(rows, minlength=len(batch.counts))
        compact_columns, scratch = np.split(scratch, [len(columns)])
        compact_columns[:] = columns
        batches.append((batch_slice, counts, compact_columns))
    means = inputs.mean(axis=0)
    dense = np.column_stack([inputs - means, np.ones(n_rows)])
    penalties = np.append(np.full(len(features) + n_inputs, L2_PENALTY), 0)

    def compute_gradient(
        weights: np.ndarray, batch: tuple[slice, np.ndarray, np.ndarray]
    ) -> np.ndarray:
        batch_slice, counts, columns = batch
        columns = columns.astype(np.intp)
        starts = np.cumsum(counts) - counts
        margins = dense[batch_slice] @ weights[len(features) :]
        margins[counts > 0] += np.add.reduceat(
            weights.take(columns), starts[counts > 0]
        )
        errors = _sigmoid(margins) - targets[batch_slice]
        sparse_gradient = np.bincount(columns, np.repeat(errors, counts), len(features))
        return np.concatenate([sparse_gradient, errors @ dense[batch_slice]])

    # Resilient propagation (Rprop): a weight's step size grows while its gradient keeps its sign.
    parameters = np.zeros(len(penalties))
    prev_signs = np.zeros(len(penalties))
    step_sizes = np.full(len(penalties), 0.001)
    scale_factors = np.append(scales, np.ones(n_inputs + 1))
    with ThreadPoolExecutor(N_THREADS) as pool:
        for _ in range(N_STEPS):
            gradient = scale_factors * sum(
                pool.map(partial(compute_gradient, scale_factors * parameters), batches)
            )
            signs = np.sign(gradient + penalties * parameters)
            sign_flipped = signs * prev_signs < 0
            step_sizes = np.minimum(
                step_sizes * np.where(sign_flipped, 0.5, 1 + 0.2 * signs * prev_signs),
                1,
            )
            prev_signs = np.where(sign_flipped, 0, signs)
            parameters -= step_sizes * prev_signs
    sparse_weights, input_weights, (bias,) = np.split(parameters, [len(features), -1])
    return Logistic(
        features, scales * sparse_weights, input_weights, bias - means @ input_weights
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
