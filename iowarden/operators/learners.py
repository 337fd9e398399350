"""The five classifiers, with their tuned hyperparameters and search grids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)

from iowarden.functions.draws import SEED


@dataclass(frozen=True)
class Learner:
    """An MLlib classifier and its training configuration.

    Attributes:
        params: MLlib parameters for a single fit.
        grid: candidate values for grid search, which override ``params``.
        size_param: the parameter that sets the number of boosting rounds; models with fewer
            rounds are prefixes of the longest fit.
        balanced: weight rows so that both classes contribute equally.
        scaled: standardise the features before fitting; linear models only.
    """

    name: str
    estimator: type[Classifier]
    params: Mapping[str, Any]
    grid: Mapping[str, Sequence[float]]
    size_param: str | None = None
    balanced: bool = False
    scaled: bool = False

    def __post_init__(self) -> None:
        if self.scaled and not self.is_linear:
            raise ValueError(f"scaling has no effect on {self.name}")

    @property
    def is_linear(self) -> bool:
        return self.estimator in (LogisticRegression, LinearSVC)

    @property
    def is_ensemble(self) -> bool:
        return self.estimator in (RandomForestClassifier, GBTClassifier)

    @property
    def folder_name(self) -> str:
        """The name of the directory in which the model is saved."""
        return self.name.replace(" ", "_")

    def with_params(self, **params: Any) -> "Learner":
        return replace(self, params={**self.params, **params})

    def settings(self) -> list[dict[str, float]]:
        """Return all parameter combinations in the grid, with the last parameter varying fastest."""
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]


LOGISTIC = Learner(
    "Logistic Regression",
    LogisticRegression,
    params={
        "family": "binomial",
        "regParam": 0.1,
        "elasticNetParam": 0.5,
        "maxIter": 100,
    },
    grid={"regParam": (0.05, 0.1, 0.15), "elasticNetParam": (0.25, 0.5, 0.75)},
)
SVM = Learner(
    "Linear SVM",
    LinearSVC,
    params={"regParam": 0.1, "maxIter": 100},
    grid={"regParam": (0.05, 0.1, 0.15)},
)
TREE = Learner(
    "Decision Tree",
    DecisionTreeClassifier,
    params={"maxDepth": 10, "seed": SEED},
    grid={"maxDepth": (9, 10, 11, 12)},
)
# cacheNodeIds caches each row's current node, which avoids re-traversing all trees at every level.
FOREST = Learner(
    "Random Forest",
    RandomForestClassifier,
    params={"numTrees": 75, "maxDepth": 12, "seed": SEED, "cacheNodeIds": True},
    grid={"numTrees": (50, 75), "maxDepth": (10, 12)},
)
GBT = Learner(
    "GBT",
    GBTClassifier,
    params={"maxIter": 50, "maxDepth": 8, "stepSize": 0.5, "seed": SEED},
    grid={"maxIter": (30, 50), "stepSize": (0.05, 0.1, 0.5)},
    size_param="maxIter",
)
WEIGHTED_FOREST = replace(
    FOREST.with_params(numTrees=100, maxDepth=10),
    name="Weighted Random Forest",
    balanced=True,
)

DEFAULT_LEARNERS = (LOGISTIC, SVM, TREE, FOREST, GBT)
LEARNERS = {
    "logistic": LOGISTIC,
    "svm": SVM,
    "tree": TREE,
    "forest": FOREST,
    "gbt": GBT,
    "weighted-forest": WEIGHTED_FOREST,
}
