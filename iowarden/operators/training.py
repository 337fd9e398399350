"""Training, scoring and fit diagnostics for MLlib classifiers."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Any, Self

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassificationModel,
    GBTClassifier,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.operators.binning import BinnedRows, bin_rows
from iowarden.operators.classes import class_counts, class_weight
from iowarden.operators.learners import Learner
from iowarden.operators.linear_models import (
    LinearFit,
    can_fit_linear,
    fit_linear,
    build_linear_model,
    make_linear_scorer,
)
from iowarden.operators.matrices import Scorer, score_column
from iowarden.operators.tree_models import (
    fit_binned_scorer,
    can_fit_binned,
    can_grow_together,
    fit_binned,
)
from iowarden.schema import FEATURES
from iowarden.session import ensure_parallelism
from iowarden.sources import storage

# A fit runs hundreds of short stages, so partitions must amortize task overhead yet fit in cache.
MIN_ROWS_PER_PARTITION = 5_000
MAX_ROWS_PER_PARTITION = 1_000_000
# Duplicate rows are spread across partitions in chunks of this size to avoid partition skew.
COPIES_PER_BUNDLE = 256
MAX_CONCURRENT_FITS = 12
# Smaller datasets fit in any cache, and MLlib's native fit avoids starting many Python tasks.
MIN_BLOCKED_ROWS = 250_000

# Declaring both classes saves MLlib a pass to count them and lets it fit when one is absent.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Rows that match on these columns tend to reach the same tree nodes, improving CPU cache locality.
_LEADING_SORT_COLUMNS = ("is_write", "size_bytes", "war", "total_lapse")


@dataclass(frozen=True)
class TrainingSet:
    """Training data shared across fits, with features as both columns and an assembled vector.

    When used as a context manager, it unpersists its cached data on exit.
    """

    assembler: VectorAssembler
    vectors: DataFrame
    counts: Mapping[int, int]
    cached: DataFrame | None = None
    _binned: dict[tuple, BinnedRows] = field(
        default_factory=dict, init=False, compare=False
    )
    _lock: Lock = field(default_factory=Lock, init=False, compare=False)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    @property
    def n_rows(self) -> int:
        return sum(self.counts.values())

    @property
    def features(self) -> list[str]:
        return self.assembler.getInputCols()

    @property
    def is_large(self) -> bool:
        return self.n_rows >= MIN_BLOCKED_ROWS

    def where(self, condition: Column) -> "TrainingSet":
        subset_df = self.vectors.where(condition)
        return TrainingSet(self.assembler, subset_df, class_counts(subset_df))

    def without_each(self, column: str, values: Sequence[int]) -> list["TrainingSet"]:
        """Return one subset per value, holding it out of ``column``; class counts take one scan."""
        group_counts = self.vectors.groupBy(column, "label").count().dropna().collect()
        subsets = []
        for held_out in values:
            counts = Counter()
            for group_value, label, count in group_counts:
                if group_value != held_out:
                    counts[int(label)] += count
            subset_df = self.vectors.where(F.col(column) != held_out)
            subsets.append(
                TrainingSet(self.assembler, subset_df, dict(sorted(counts.items())))
            )
        return subsets

    def with_features(self, features: Sequence[str]) -> "TrainingSet":
        """Return a training set with the same rows and a subset of the features."""
        indices = [self.assembler.getInputCols().index(name) for name in features]
        slicer = VectorSlicer(
            inputCol="all_features", outputCol="features", indices=indices
        )
        sliced_df = slicer.transform(
            self.vectors.withColumnRenamed("features", "all_features")
        )
        return TrainingSet(
            build_assembler(features), sliced_df.drop("all_features"), self.counts
        )

    def concurrency(self, n_fits: int) -> int:
        """Return how many fits to run concurrently: two, or more if one fit leaves cores idle."""
        n_cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        target_concurrency = 2 * n_cores // _min_partition_count(self.n_rows)
        return min(n_fits, MAX_CONCURRENT_FITS, max(2, target_concurrency))

    def fit(self, learner: Learner) -> PipelineModel | None:
        """Fit a pipeline that reads feature columns by name, or return None if there are no rows."""
        if not self.n_rows:
            return None
        if self._takes_blocks(learner):
            return next(self.fit_together([learner]))
        train_df = self.vectors
        classifier = learner.estimator(**learner.params)
        stages = [classifier]
        if isinstance(classifier, LogisticRegression) and 1 not in self.counts:
            # With two classes declared but one present, MLlib's logistic regression assumes class 1.
            train_df = train_df.withMetadata(
                "label", {"ml_attr": {"type": "nominal", "num_vals": 1}}
            )
        if learner.balanced:
            train_df = train_df.withColumn("class_weight", class_weight(self.counts))
            classifier.setWeightCol("class_weight")
        if learner.scaled:
            stages.insert(
                0,
                StandardScaler(withMean=True, inputCol="features", outputCol="scaled"),
            )
            classifier.setFeaturesCol("scaled")
        return PipelineModel(
            [self.assembler, *Pipeline(stages=stages).fit(train_df).stages]
        )

    def can_fit_together(self, learners: Sequence[Learner]) -> bool:
        """Return whether these configurations of one learner can share passes over the data."""
        return all(map(self._takes_blocks, learners)) and (
            learners[0].is_linear or can_grow_together(_build_classifiers(learners))
        )

    def fit_together(self, learners: Sequence[Learner]) -> Iterator[PipelineModel]:
        """Fit several hyperparameter configurations of one learner on compact row blocks."""
        spark = self.vectors.sparkSession
        classifiers = _build_classifiers(learners)
        if learners[0].is_linear:
            fits = zip(classifiers, self._linear_fits(classifiers))
            models = (
                build_linear_model(spark, classifier, fit) for classifier, fit in fits
            )
        else:
            models = fit_binned(spark, classifiers, *self._bins(learners[0]))
        return (PipelineModel([self.assembler, model]) for model in models)

    def fit_scorer(self, learners: Sequence[Learner]) -> Scorer:
        """Fit the same models as ``fit_together`` and return one scorer for ranking rows in tasks."""
        if learners[0].is_linear:
            return make_linear_scorer(self._linear_fits(_build_classifiers(learners)))
        return fit_binned_scorer(_build_classifiers(learners), *self._bins(learners[0]))

    def release(self) -> None:
        """Unpersist the cached rows and any binned blocks created during fitting."""
        if self.cached is not None:
            self.cached.unpersist()
        with self._lock:
            while self._binned:
                self._binned.popitem()[1].blocks.unpersist()

    def _linear_fits(self, classifiers: Sequence[Classifier]) -> list[LinearFit]:
        return fit_linear(
            classifiers, self.vectors, self.features, self.counts[1] / self.counts[0]
        )

    def _bins(self, learner: Learner) -> tuple[BinnedRows, np.ndarray]:
        """Return the rows binned to bytes, cached across compatible fits, and the class weights."""
        class_weights, [classifier] = np.ones(2), _build_classifiers([learner])
        if learner.balanced:
            for label, count in self.counts.items():
                class_weights[label] = self.n_rows / (len(self.counts) * count)
        cache_key = max_bins, seed, _ = (
            classifier.getMaxBins(),
            classifier.getSeed(),
            learner.balanced,
        )
        with self._lock:
            if cache_key not in self._binned:
                self._binned[cache_key] = bin_rows(
                    self.vectors,
                    self.features,
                    self.n_rows,
                    max_bins,
                    seed,
                    class_weights,
                )
            return self._binned[cache_key], class_weights

    def _takes_blocks(self, learner: Learner) -> bool:
        if not self.is_large or (
            learner.balanced and learner.estimator is GBTClassifier
        ):
            return False
        classifier = learner.estimator(**learner.params)
        if not learner.is_linear:
            return can_fit_binned(classifier)
        is_supported = len(self.counts) == 2 and not (
            learner.balanced or learner.scaled
        )
        return is_supported and can_fit_linear(classifier, len(self.features))


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles feature columns into the classifier's input vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def training_set(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (),
    *,
    for_trees: bool = True,
) -> TrainingSet:
    """Build a ``TrainingSet`` from valid ``rows``, retaining the ``keep`` columns.

    MLlib samples per partition, so the partition count, partition assignment and row order are
    derived from the data alone. The same rows therefore produce the same model on any cluster.
    Checkpointing preserves that order after executor loss, which matters because boosting pairs
    rows with residuals by position. It also truncates the lineage, keeping the query plan out of
    the thousands of tasks in a fit.

    Large tables use the columnar cache instead, because hyperparameter search scans them several
    times per fold and checkpoints are deserialized row by row. A lost partition is recomputed in
    the same sort order. Linear models do not sample, so a large table is only sorted and cached
    when ``for_trees`` is set.
    """
    storage.ensure_checkpoint_dir(rows.sparkSession)
    counts = class_counts(rows)
    assembler = build_assembler(features)
    is_large = sum(counts.values()) >= MIN_BLOCKED_ROWS
    columns = [*features, "label", *keep]
    copies_left = F.col("copies_left")
    chunk_size = F.lit(COPIES_PER_BUNDLE)
    sorted_df = (
        rows.groupBy(*columns)
        .count()
        .withColumn(
            "copies_left", F.explode(F.sequence("count", F.lit(1), -chunk_size))
        )
        .repartition(
            _target_partition_count(sum(counts.values())),
            *features,
            "label",
            copies_left,
        )
        .sortWithinPartitions(
            *sorted(columns, key=lambda name: name not in _LEADING_SORT_COLUMNS)
        )
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least(copies_left, chunk_size)))
        )
    )
    label = F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL)
    train_df = ensure_parallelism(rows) if is_large and not for_trees else sorted_df
    train_df = train_df.select(
        *features, label, *(name for name in keep if name not in features)
    )
    if is_large:
        cached_df = train_df.persist() if for_trees else None
        return TrainingSet(assembler, assembler.transform(train_df), counts, cached_df)
    return TrainingSet(assembler, assembler.transform(train_df).checkpoint(), counts)


def sort_for_scoring(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Sort within partitions to speed up tree ensemble scoring.

    Requests with the same size and feature sparsity pattern mostly reach the same tree nodes,
    which improves CPU cache locality. Using a single hash as the sort key keeps the sort cheap.
    """
    hash_cols = (
        name if name == "size_bytes" else F.col(name).cast("boolean")
        for name in features
    )
    return rows.sortWithinPartitions(F.hash(*hash_cols))


def batch_scorer(model: PipelineModel | None) -> Scorer | None:
    """Return the vectorized scorer of a tree model freshly trained on a large table, else None."""
    return getattr(model.stages[-1], "batch_scorer", None) if model else None


def with_scores(
    rows: DataFrame, model: PipelineModel | None, *, in_batches: bool = False
) -> DataFrame:
    """Add ``score`` and ``prediction`` columns; both are null if ``model`` is None.

    The score is the probability of ransomware, or the margin for an SVM. MLlib traverses trees row
    by row; set ``in_batches`` to use the model's ``batch_scorer`` instead, if it has one.
    """
    scored_df = rows
    score = F.lit(None).cast("double")
    threshold = 0.0
    if in_batches and (scorer := batch_scorer(model)):
        score = score_column(scorer, model.stages[0].getInputCols())
        threshold = 0.5
    elif model is not None:
        has_probability = not isinstance(model.stages[-1], LinearSVCModel)
        vector_col, threshold = (
            ("probability", 0.5) if has_probability else ("rawPrediction", 0.0)
        )
        scored_df = model.transform(rows)
        score = vector_to_array(F.col(vector_col))[1]
    scored_df = scored_df.select(*rows.columns, score.alias("score"))
    return scored_df.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def describe_fit(model: PipelineModel) -> dict[str, Any]:
    """Return convergence statistics for a freshly fitted linear model, or a tree model's size."""
    classifier = model.stages[-1]
    if isinstance(classifier, DecisionTreeClassificationModel):
        return {
            "n_trees": 1,
            "total_nodes": classifier.numNodes,
            "depth": classifier.depth,
        }
    if not isinstance(classifier, LogisticRegressionModel | LinearSVCModel):
        return {
            "n_trees": len(classifier.treeWeights),
            "total_nodes": classifier.totalNumNodes,
        }
    if hasattr(classifier, "objective_history"):
        losses = classifier.objective_history
        iterations = len(classifier.objective_history) - 1
    else:
        summary = (
            classifier.summary() if callable(classifier.summary) else classifier.summary
        )
        losses = summary.objectiveHistory
        iterations = summary.totalIterations
    return {
        "iterations": iterations,
        "converged": iterations < classifier.getMaxIter(),
        "final_loss": losses[-1],
        "last_improvement": losses[-2] - losses[-1] if len(losses) > 1 else None,
    }


def get_fitted_params(model: PipelineModel) -> dict[str, str]:
    """Return all parameters of the model's classifier as strings, including MLlib defaults."""
    params = {
        param.name: str(value)
        for param, value in model.stages[-1].extractParamMap().items()
    }
    return dict(sorted(params.items()))


def _build_classifiers(learners: Sequence[Learner]) -> list[Classifier]:
    weight_params = {"weightCol": "class_weight"} if learners[0].balanced else {}
    return [
        learner.estimator(**learner.params, **weight_params) for learner in learners
    ]


def _min_partition_count(n_rows: int) -> int:
    return max(1, math.ceil(n_rows / MAX_ROWS_PER_PARTITION))


def _target_partition_count(n_rows: int) -> int:
    """Return a partition count that grows with ``sqrt(n_rows)`` until partitions reach max size."""
    return max(
        math.isqrt(n_rows // MIN_ROWS_PER_PARTITION) + 1, _min_partition_count(n_rows)
    )
