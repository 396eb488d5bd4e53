"""Ridge regression and Spark ML wrappers for gradient boosting, random forests and k-means."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tailback.errors import ModelFailed
from tailback.models.base import as_matrix
from tailback.models.forest import Forest
from tailback.models.layers import Layer
from tailback.models.network import Network
from tailback.models.trees import ForestSettings
from tailback.session import materialize, new_work_dir

# Keeps the normal equations solvable when features are constant or collinear.
RIDGE_PENALTY = 1e-5
# A variance below this is treated as floating-point noise in a constant column.
_ROUNDING_TOLERANCE = 1e-12


def _to_features_and_label(train_df: DataFrame) -> DataFrame:
    features = array_to_vector("inputs").alias("features")
    return train_df.select(features, col("target").alias("label"))


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of ``[inputs, target, 1]`` for one partition."""
    gram = None
    for batch in filter(len, batches):
        targets = batch["target"].to_numpy(zero_copy_only=False)
        values = np.column_stack(
            [as_matrix(batch["inputs"]), targets, np.ones(len(batch))]
        )
        gram = values.T @ values + (0 if gram is None else gram)
    if gram is not None:
        yield pa.record_batch({"place": np.arange(gram.size), "total": gram.ravel()})


def fit_linear(train_df: DataFrame, penalty: float = RIDGE_PENALTY) -> Network:
    """Fit a ridge regression of ``target`` on ``inputs`` in one pass using the normal equations.

    As in Spark ML, the penalty applies to standardized inputs and is divided by the target's
    standard deviation. Unlike Spark ML, tasks aggregate whole batches rather than single rows.
    """
    sums = train_df.select("inputs", "target").mapInArrow(
        _sum_products, "place long, total double"
    )
    totals = (
        sums.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    gram = totals["total"].to_numpy().reshape(math.isqrt(len(totals)), -1)
    moments = gram[:-1, :-1] / gram[-1, -1]
    means = gram[-1, :-1] / gram[-1, -1]
    covariances = moments - np.outer(means, means)
    variances = covariances.diagonal()
    weights = np.zeros(len(means) - 1)
    if variances[-1] > _ROUNDING_TOLERANCE:
        if not np.isfinite(gram).all():
            raise ModelFailed("a linear model needs finite inputs and targets")
        active = np.flatnonzero(
            (variances > _ROUNDING_TOLERANCE * moments.diagonal())[:-1]
        )
        ridge = np.diag(variances[active] * penalty / math.sqrt(variances[-1]))
        weights[active] = np.linalg.solve(
            covariances[active][:, active] + ridge, covariances[active, -1]
        )
    intercept = means[-1] - means[:-1][weights != 0] @ weights[weights != 0]
    return Network((Layer("linear", len(weights), 1),), np.append(weights, intercept))


def fit_binned_forest(
    train_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a Spark ML random forest, which samples from all examples and splits at feature quantiles.

    Training takes one pass over the data per few thousand nodes, so it is best for shallow trees.
    Spark ML has no equivalent of ``min_split``.
    """
    estimator = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    # PySpark only exposes tree nodes through the saved model files.
    model_dir = new_work_dir(train_df.sparkSession, "binned-forest")
    estimator.fit(_to_features_and_label(train_df)).save(model_dir)
    model_df = train_df.sparkSession.read.parquet(f"{model_dir}/data").select(
        "treeID", "nodeData.*"
    )
    nodes_df = model_df.selectExpr(
        "treeID AS tree_no",
        "id AS node_no",
        "leftChild AS left_no",
        "rightChild AS right_no",
        "split.featureIndex AS input_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "prediction AS node_value",
    )
    return Forest(nodes_df)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees."""

    trees: int = 12
    max_depth: int = 4
    learning_rate: float = 0.2
    min_leaf: int = 20
    seed: int = 42


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """Gradient-boosted regression trees, each fitted to the residuals of the preceding trees."""

    kind: ClassVar[str] = "boosted_trees"
    confidence: ClassVar[float | None] = None

    fitted: GBTRegressionModel

    def score(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        features_df = df.withColumn("features", array_to_vector("inputs"))
        return self.fitted.transform(
            features_df, {self.fitted.predictionCol: output_col}
        ).drop("features")

    def save(self, spark: SparkSession, path: str, name: str) -> None:
        self.fitted.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        return cls(GBTRegressionModel.read().session(spark).load(path))


def fit_boosted_trees(
    train_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> BoostedTrees:
    """Fit gradient-boosted trees that predict ``target`` from ``inputs`` with squared-error loss."""
    estimator = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf,
        seed=settings.seed,
    )
    return BoostedTrees(estimator.fit(_to_features_and_label(train_df)))


def assign_clusters(
    df: DataFrame, columns: Sequence[str], num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``cluster`` column using unweighted k-means on ``columns``."""
    features_df = materialize(df).withColumn(
        "features", array_to_vector(array(*columns))
    )
    if features_df.isEmpty():
        return df.withColumn("cluster", lit(0))
    estimator = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
