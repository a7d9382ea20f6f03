"""Tree model types and their hyperparameters."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column

from wearline.functions.draws import SEED, TEST_SHARE, assign_split

FEATURE_VECTOR_COL = "_inputs"
_MEMBER_PREDICTION_COL = "_vote"

# Large forests are trained as concurrent subforests, each on all training rows, to keep cores busy between levels.
_TREES_PER_GROUP = 25

# Beyond this depth, caching each row's node id is cheaper than traversing every tree again at each level.
_SHALLOW_DEPTH = 10


@dataclass(frozen=True, kw_only=True)
class Holdout:
    """Train/test split settings. Holds out a fraction of either individual readings or entire engines."""

    test_share: float = TEST_SHARE
    split_by: str = "reading_id"
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 <= self.test_share < 1:
            raise ValueError(
                f"the test share must be at least 0 and below 1, not {self.test_share}"
            )

    def split(self) -> Column:
        """Return a column that assigns each row to 'train' or 'test'."""
        return assign_split(self.split_by, self.test_share, self.seed)


@dataclass(frozen=True)
class ForestSettings(Holdout):
    """Settings for a random forest that considers sqrt(n_features) features at each split.

    Every tree samples from the full training set. Only these three hyperparameters limit the model size.
    """

    trees: int = 200
    max_depth: int = 20
    min_leaf_rows: int = 4

    kind: ClassVar[str] = "forest"
    model_class: ClassVar[type] = RandomForestRegressionModel

    def estimators(self) -> list[RandomForestRegressor]:
        """Return one estimator per subforest, each with the same number of trees."""
        n_groups = _find_largest_divisor(self.trees, self.trees // _TREES_PER_GROUP)
        return [
            self._estimator(self.trees // n_groups, self.seed + group * self.trees)
            for group in range(n_groups)
        ]

    def _estimator(self, n_trees: int, seed: int) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol=FEATURE_VECTOR_COL,
            labelCol="rul",
            predictionCol=_MEMBER_PREDICTION_COL,
            numTrees=n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=self.max_depth > _SHALLOW_DEPTH,
            seed=seed,
        )


@dataclass(frozen=True)
class BoostingSettings(Holdout):
    """Settings for gradient-boosted trees with squared loss."""

    trees: int = 12
    max_depth: int = 4
    step_size: float = 0.25

    kind: ClassVar[str] = "boosting"
    model_class: ClassVar[type] = GBTRegressionModel

    def estimators(self) -> list[GBTRegressor]:
        """Return a single estimator, since each tree is fitted to the residuals of the previous ones."""
        estimator = GBTRegressor(
            featuresCol=FEATURE_VECTOR_COL,
            labelCol="rul",
            predictionCol=_MEMBER_PREDICTION_COL,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            lossType="squared",
            seed=self.seed,
        )
        return [estimator]


def _find_largest_divisor(total: int, limit: int) -> int:
    """Return the largest divisor of ``total`` that is at most ``limit``, or 1 if there is none."""
    return max(
        (divisor for divisor in range(1, limit + 1) if total % divisor == 0), default=1
    )


Settings = ForestSettings | BoostingSettings
SETTINGS_BY_KIND = {
    settings.kind: settings for settings in (ForestSettings, BoostingSettings)
}

FULL_FOREST = ForestSettings()

# Each tree level costs at least one pass over the data, so exploratory runs use a smaller forest.
QUICK_FOREST = ForestSettings(trees=20, max_depth=8)
