"""The completion model: a class-balanced random forest."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.errors import DataError
from finishline.models.growing import (
    Forest,
    compute_bin_edges,
    build_binned_blocks,
    compute_out_of_fold_edges,
    grow_trees,
)
from finishline.models.trees import NODE, TreeParams, Tree
from finishline.operators.guards import require_columns
from finishline.operators.labels import LABEL, class_weights
from finishline.operators.metrics import SCORE
from finishline.schema import DEFAULT_SEED
from finishline.session import map_concurrently, create_small_dataframe
from finishline.sources.workspace import Workspace

FEATURES_COL = "_features"
TOP_FEATURES = 15
# A task holds a whole partition in memory while it sorts or permutes a feature's values.
VALUES_PER_PARTITION = 8_000_000
# Small datasets are still split into a few partitions for parallelism. Trees sample users per partition, so the
# partition count must not depend on the cluster size.
MIN_PARTITION_USERS = 2_000
PARTITIONS_FOR_SPEED = 4
# Node paths are encoded as 32-bit integers.
MAX_DEPTH = 30
# Cores are divided among FITS_SHARING_CORES fits; a few extra fits run concurrently to use idle cores.
FITS_SHARING_CORES, FITS_AT_ONCE = 4, 6


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each tree trains on ``sample_share`` of the users; the default matches the expected distinct fraction of a bootstrap
    sample. Sampling is without replacement, so that ``min_leaf`` counts distinct users. By default, ``min_leaf`` is the
    only effective limit on tree growth.
    """

    trees: int = 100
    min_leaf: int = 10
    max_depth: int = MAX_DEPTH
    sample_share: float = 0.632
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or self.min_leaf < 1:
            raise ValueError("trees and min_leaf must be at least 1")
        if not (0 <= self.max_depth <= MAX_DEPTH and 0 < self.sample_share <= 1):
            raise ValueError(
                f"max_depth must be from 0 to {MAX_DEPTH}, and sample_share above 0 and at most 1"
            )


def _feature_array() -> Column:
    return vector_to_array(F.col(FEATURES_COL)).alias("values")


class BinnedUsers(NamedTuple):
    """Binned training data: ``blocks`` of users, the bin ``edges`` of each feature, and the class sizes."""

    blocks: DataFrame
    edges: Sequence[np.ndarray]
    class_sizes: dict[bool, int]


def fit_forest(
    users: BinnedUsers, settings: ForestSettings, tasks: int | None = None
) -> Forest:
    """Fit a forest with balanced class weights.

    ``tasks`` defaults to one per core and affects only speed, not the result.
    """
    blocks, edges, class_sizes = users
    weights = tuple(
        class_weights(class_sizes).get(label, 1.0) for label in (False, True)
    )
    params = TreeParams(
        len(edges),
        weights,
        settings.min_leaf,
        settings.max_depth,
        settings.sample_share,
        settings.seed,
    )
    tasks = tasks or blocks.sparkSession.sparkContext.defaultParallelism
    return grow_trees(
        blocks, sum(class_sizes.values()), edges, settings.trees, params, tasks
    )


class CompletionModel:
    """A fitted forest and its ordered feature names."""

    def __init__(self, assembler: VectorAssembler, forest: Forest):
        self._assembler, self._forest = assembler, forest

    @classmethod
    def load(cls, path: str) -> "CompletionModel":
        """Load a model written by :meth:`save` from ``path``."""
        header, *parts = (
            row.content
            for row in sorted(SparkSession.active().read.parquet(path).collect())
        )
        metadata = json.loads(header)
        edges = [np.array(feature_edges, float) for feature_edges in metadata["edges"]]
        forest = Forest(
            edges,
            tuple(metadata["class_weights"]),
            [Tree(np.frombuffer(part, NODE)) for part in parts],
        )
        return cls(
            VectorAssembler(inputCols=metadata["features"], outputCol=FEATURES_COL),
            forest,
        )

    def save(self, workspace: Workspace) -> str:
        """Write the model to the workspace's ``model`` table, overwriting any existing one, and return the path.

        Part 0 holds JSON metadata with the features, bin edges and class weights. Each remaining part holds one tree.
        """
        forest = self._forest
        edges = [feature_edges.tolist() for feature_edges in forest.edges]
        header = json.dumps(
            {
                "features": self.features,
                "edges": edges,
                "class_weights": forest.class_weights,
            }
        )
        contents = header.encode(), *(tree.nodes.tobytes() for tree in forest.trees)
        parts = [
            pa.record_batch({"part": [part], "content": [content]})
            for part, content in enumerate(contents)
        ]
        workspace.write(
            "model", workspace.spark.createDataFrame(pa.Table.from_batches(parts))
        )
        return workspace.path("model")

    @cached_property
    def _shared(self) -> Broadcast:
        """The forest broadcast as plain arrays, so that executors can deserialize it without this package."""
        forest = self._forest
        parts = (
            forest.edges,
            forest.class_weights,
            [tree.nodes for tree in forest.trees],
        )
        return SparkSession.active().sparkContext.broadcast(parts)

    @property
    def features(self) -> list[str]:
        """The feature columns required for scoring."""
        return self._assembler.getInputCols()

    def first_trees(self, num_trees: int) -> "CompletionModel":
        """Return a model with only the first ``num_trees`` trees, equivalent to refitting with that many."""
        return CompletionModel(
            self._assembler, replace(self._forest, trees=self._forest.trees[:num_trees])
        )

    def score(self, users: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add each user's predicted completion probability. Raises if a feature column is missing."""
        require_columns(users, self.features)
        return self.score_vectors(self._assembler.transform(users), output_col).drop(
            FEATURES_COL
        )

    def score_vectors(self, vectors: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Like :meth:`score`, for the assembled feature vectors of a :class:`TrainingSet`."""
        broadcast_forest = self._shared

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            edges, weights, nodes = broadcast_forest.value
            forest = Forest(edges, weights, list(map(Tree, nodes)))
            for batch in batches:
                yield pa.array(forest.probabilities(batch))

        return vectors.withColumn(output_col, predict_proba(_feature_array()))

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return each feature with its importance (normalized impurity decrease), most important first."""
        importances = self._forest.importances().tolist()
        return sorted(
            zip(self.features, importances), key=lambda pair: (-pair[1], pair[0])
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, cached and counted once for reuse across fits. See :func:`training_set`."""

    rows: DataFrame
    assembler: VectorAssembler
    sizes: dict[tuple[int, bool], int]
    _cached: list[DataFrame] = field(default_factory=list)

    def run_fits(self, fit_fn: Callable[..., Any], items: Iterable) -> list:
        """Apply ``fit_fn`` to the items concurrently, passing each call its share of the cores as ``tasks``."""
        spark, items = self.rows.sparkSession, list(items)
        tasks = math.ceil(
            spark.sparkContext.defaultParallelism
            / min(len(items) or 1, FITS_SHARING_CORES)
        )
        return map_concurrently(
            spark, partial(fit_fn, tasks=tasks), items, at_once=FITS_AT_ONCE
        )

    def class_sizes(self, holdout_fold: int | None = None) -> dict[bool, int]:
        """Return the number of users in each observed class, excluding ``holdout_fold`` if given."""
        sizes = Counter()
        for (fold, label), num_users in self.sizes.items():
            if holdout_fold is None or fold != holdout_fold:
                sizes[label] += num_users
        return dict(sizes)

    def edges_without(self, folds: Sequence[int]) -> dict[int, list[np.ndarray]]:
        """Compute, in a single pass, the bin edges that :meth:`binned` would use with each of ``folds`` held out."""
        df = self.rows.select("fold", _feature_array())
        num_features = len(self.assembler.getInputCols())
        return dict(zip(folds, compute_out_of_fold_edges(df, num_features, folds)))

    def binned(
        self,
        holdout_fold: int | None = None,
        cache: bool = False,
        edges: Sequence[np.ndarray] | None = None,
    ) -> BinnedUsers:
        """Bin the features of all users outside ``holdout_fold``, using edges computed from those users only.

        Set ``cache`` to reuse the binned data across fits. Passing precomputed ``edges`` saves a pass over the data.
        """
        df = (
            self.rows
            if holdout_fold is None
            else self.rows.filter(F.col("fold") != holdout_fold)
        )
        df = df.select(F.col(LABEL).cast("boolean").alias("label"), _feature_array())
        if edges is None:
            edges = compute_bin_edges(df, len(self.assembler.getInputCols()))
        blocks = build_binned_blocks(df, edges)
        if cache:
            self._cached.append(blocks.persist())
            blocks.count()
        return BinnedUsers(blocks, edges, self.class_sizes(holdout_fold))

    def fit(
        self,
        settings: ForestSettings,
        holdout_fold: int | None = None,
        tasks: int | None = None,
    ) -> CompletionModel:
        """Fit a model on all rows, excluding ``holdout_fold`` if given."""
        return CompletionModel(
            self.assembler, fit_forest(self.binned(holdout_fold), settings, tasks)
        )

    def release(self) -> None:
        """Unpersist all cached DataFrames."""
        for df in (*self._cached, self.rows):
            df.unpersist()


def _partition_count(num_users: int, features: int) -> int:
    min_partitions = min(PARTITIONS_FOR_SPEED, num_users // MIN_PARTITION_USERS)
    return max(
        math.ceil(num_users * features / VALUES_PER_PARTITION), min_partitions, 1
    )


@contextmanager
def training_set(labelled: DataFrame, features: Sequence[str]) -> Iterator[TrainingSet]:
    """Yield a cached training set from a table with ``user_id``, the label, the features and optionally ``fold``.

    Rows are partitioned and sorted by user id, so the fitted forest is independent of input order and core count, and
    a lost cached partition is recomputed deterministically. ``labelled`` is read twice.
    """
    require_columns(labelled, features)
    fold_col = F.col("fold") if "fold" in labelled.columns else F.lit(0).alias("fold")
    sizes = {
        (fold, label): num_users
        for fold, label, num_users in labelled.groupBy(fold_col, LABEL)
        .count()
        .collect()
    }
    if not sizes:
        raise DataError("there are no labelled users to fit a model to")
    if any(label is None for _, label in sizes):
        raise DataError("some users to fit a model to have no label")

    num_partitions = _partition_count(sum(sizes.values()), len(features))
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
    vectors = (
        assembler.transform(labelled)
        .select("user_id", LABEL, fold_col, FEATURES_COL)
        .repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    training = TrainingSet(vectors, assembler, sizes)
    try:
        vectors.count()
        yield training
    finally:
        training.release()


def fit_model(
    labelled: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> CompletionModel:
    """Fit a model to all rows of a labelled table."""
    with training_set(labelled, features) as training:
        return training.fit(settings)


def get_feature_importances(
    spark: SparkSession, model: CompletionModel, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return each feature's importance (``weight``), 1-based rank (``place``) and top-N flag (``is_top``)."""
    rows = [
        (name, weight, rank, rank <= top_n)
        for rank, (name, weight) in enumerate(model.ranked_features(), 1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, weight double, place int, is_top boolean"
    )
