"""The three model-ready datasets, and the persisted feature matrices and step weights used to build them.

* ``baseline``, 7 features: counts per action and active days.
* ``auto``, 354 features: 76 series statistics and 278 relational aggregates.
* ``final``, 387 features: the ``auto`` features, 18 ratios and 15 difficulty-weighted step scores.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from finishline.functions.ratios import ratio_columns
from finishline.operators import matrices, series, steps
from finishline.operators.activity import BASELINE_FEATURES, summarize_users
from finishline.operators.course import block_names, first_graded_steps
from finishline.operators.early import early_rows_with_shared_cutoff
from finishline.operators.interactions import get_distinct_users
from finishline.operators.labels import CompletionCriteria, completion_flags
from finishline.operators.series import SERIES_STATISTICS
from finishline.operators.skew import Stage
from finishline.relational import definitions
from finishline.relational.definitions import (
    RELATIONAL_FEATURES,
    Feature,
    FeatureOptions,
)
from finishline.relational.matrix import feature_matrix
from finishline.schema import COHORTS, EARLY_WINDOW, TRAIN
from finishline.session import map_concurrently, run_concurrently
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace, scratch_space

SYNTHESIZED = "synthesized_features"
SERIES = "series_features"
RELATIONAL = "relational_features"
STEP_WEIGHTS = "step_weights"
SELECTED_FEATURES = "selected_generated_features"
SELECTED_STEPS = "selected_steps"
KEYS = ("cohort", "user_id")

# The series statistics that the models use, by channel.
_MOMENTS = ("length", "mean", "variance", "skewness", "kurtosis")
_MODEL_STATISTICS = {
    "discovered": ("length",),
    "viewed": [name for name in SERIES_STATISTICS if name != "maximum"],
    "started_attempt": (*_MOMENTS, "autocorrelation__lag_1"),
    "wrong": (
        *_MOMENTS,
        "maximum",
        "c3__lag_1",
        *(f"autocorrelation__lag_{lag}" for lag in (0, 1, 2, 6, 7, 8, 9)),
    ),
    "passed": (
        *_MOMENTS,
        *(f"autocorrelation__lag_{lag}" for lag in series.AUTOCORRELATION_LAGS),
    ),
    "correct": [name for name in SERIES_STATISTICS if name != "minimum"],
}
MODEL_SERIES = tuple(
    sorted(
        f"{channel}__{name}"
        for channel, names in _MODEL_STATISTICS.items()
        for name in names
    )
)
MODEL_RELATIONAL = tuple(sorted(RELATIONAL_FEATURES))
SCORED_STEPS = 15


@dataclass(frozen=True)
class Recipe:
    """A dataset's feature configuration. Saved with a model so the features can be rebuilt for any cohort.

    ``score_01`` to ``score_<score_slots>`` map to ``scored_steps``; unused slots are 0. ``means`` are used to impute
    missing series statistics. The means and step ``weights`` are fitted when the recipe is first used.
    """

    series: Sequence[str] = ()
    relational: Sequence[str] = ()
    relational_matrix: str = RELATIONAL
    counts: bool = False
    ratios: bool = False
    scored_steps: Sequence[int] = ()
    score_slots: int = 0
    options: FeatureOptions = FeatureOptions()
    completion: CompletionCriteria = CompletionCriteria()
    means: Mapping[str, float] | None = None
    weights: DataFrame | None = None

    def save(self, workspace: Workspace) -> None:
        """Save the recipe to the workspace as ``recipe``, with its own copy of the step weights."""
        if self.weights is not None:
            workspace.write(STEP_WEIGHTS, self.weights)
        workspace.write_json("recipe", asdict(replace(self, weights=None)))

    @classmethod
    def load(cls, workspace: Workspace) -> "Recipe":
        """Load a recipe written by :meth:`save`."""
        saved = workspace.read_json("recipe")
        configs = {
            "options": FeatureOptions(**saved["options"]),
            "completion": CompletionCriteria(**saved["completion"]),
        }
        return cls(
            **saved
            | configs
            | {
                "weights": (
                    workspace.read(STEP_WEIGHTS) if saved["score_slots"] else None
                )
            }
        )


def load_model_window(spark: SparkSession, model_path: str) -> int:
    """Return a model's activity window in seconds from the recipe in its parent directory, or the default if absent."""
    workspace = Workspace(spark, model_path.rstrip("/").rpartition("/")[0] or ".")
    return (
        Recipe.load(workspace).options.window
        if workspace.has("recipe")
        else FeatureOptions().window
    )


class Dataset(NamedTuple):
    """One row per cohort and user, with the label (null for the scoring cohort) and one column per feature."""

    table: DataFrame
    features: tuple[str, ...]
    recipe: Recipe
    is_stored: bool = False

    def stored(self, stage: Stage) -> "Dataset":
        """Return the dataset with its joined feature blocks materialized by ``stage``, unless already materialized."""
        return (
            self
            if self.is_stored
            else self._replace(table=stage(self.table), is_stored=True)
        )

    def only(self, generated_features: Sequence[str]) -> "Dataset":
        """Drop the series and relational features not listed in ``generated_features``, keeping all rows."""
        dropped = {*self.recipe.series, *self.recipe.relational} - set(
            generated_features
        )
        series_names, relational_names, features = (
            tuple(name for name in names if name not in dropped)
            for names in (self.recipe.series, self.recipe.relational, self.features)
        )
        means = {
            name: mean
            for name, mean in self.recipe.means.items()
            if name not in dropped
        }
        recipe = replace(
            self.recipe, series=series_names, relational=relational_names, means=means
        )
        return Dataset(self.table.drop(*dropped), features, recipe, self.is_stored)


def for_both_cohorts(
    spark: SparkSession,
    build: Callable[[str], DataFrame],
    cohorts: Sequence[str] = COHORTS,
) -> DataFrame:
    """Build a DataFrame for each cohort concurrently and union the results."""
    return matrices.union_cohorts(
        dict(zip(cohorts, map_concurrently(spark, build, cohorts)))
    )


def get_settings_workspace(
    workspace: Workspace, *settings: FeatureOptions | CompletionCriteria
) -> Workspace:
    """Return a child workspace named after the non-default settings, or ``workspace`` itself if all are default."""
    overrides = sorted(
        item
        for config in settings
        for item in asdict(config).items() - asdict(type(config)()).items()
    )
    return (
        workspace.child(".".join(f"{name}-{value}" for name, value in overrides))
        if overrides
        else workspace
    )


class FeatureMatrices:
    """Computes and persists feature matrices. Each cohort's logs are filtered to the window once and then reused.

    Matrices built with non-default options are written to a subdirectory named after those options.
    """

    def __init__(
        self,
        tables: Tables,
        workspace: Workspace,
        options: FeatureOptions = FeatureOptions(),
    ):
        self.tables = tables
        self.options = options
        self.workspace = get_settings_workspace(workspace, options)
        self._cut: dict[str, DataFrame] = {}
        self._cutting = {cohort: Lock() for cohort in COHORTS}

    def early_per_log(self, cohort: str) -> DataFrame:
        """Return the cohort's rows that fall within their own log's early activity window."""
        with self._cutting[cohort]:
            if cohort not in self._cut:
                with scratch_space(self.tables.spark) as scratch:
                    df = early_rows_with_shared_cutoff(
                        self.tables.interactions(cohort),
                        scratch.stage,
                        self.options.window,
                    )
                    self._cut[cohort] = self.workspace.write(f"early_rows/{cohort}", df)
            return self._cut[cohort]

    def early(self, cohort: str) -> DataFrame:
        """Return the cohort's rows at or before the ``cutoff`` shared by both logs."""
        return self.early_per_log(cohort).filter("timestamp <= cutoff")

    def store_series(self, cohort: str) -> DataFrame:
        """Compute and write a cohort's series matrix. Scoring logs arrive prefiltered to the default window."""
        is_prefiltered = cohort != TRAIN and self.options.window == EARLY_WINDOW
        early_df = (
            self.tables.interactions(cohort)
            if is_prefiltered
            else self.early_per_log(cohort)
        )
        statistics = series.series_statistics(early_df, windowed=True)
        return self.workspace.write(
            f"{SERIES}/{cohort}", series.pivot_series_statistics(statistics)
        )

    def store_relational(
        self, cohort: str, features: Sequence[Feature], name: str = RELATIONAL
    ) -> DataFrame:
        """Compute and write a cohort's relational matrix from its own logs, plus the feature catalogue for training."""
        tables = self.tables
        if cohort == TRAIN:
            self.workspace.write(
                f"{name}/catalogue",
                definitions.build_feature_catalogue(tables.spark, features),
            )
        with scratch_space(tables.spark) as scratch:
            interactions = tables.interactions(cohort)
            early_df = self.early(cohort)
            matrix = feature_matrix(
                interactions,
                tables.course(),
                features,
                scratch.stage,
                self.options,
                early_df,
            )
            return self.workspace.write(f"{name}/{cohort}", matrix)

    def load(
        self, matrix_name: str, cohort: str, feature_names: Sequence[str]
    ) -> DataFrame:
        """Load the given features from a stored matrix, building it first if needed. Raises if a feature is missing."""
        if self.workspace.has(f"{matrix_name}/{cohort}"):
            matrix = self.workspace.read(f"{matrix_name}/{cohort}")
        elif matrix_name == SERIES:
            matrix = self.store_series(cohort)
        elif matrix_name == SYNTHESIZED:
            matrix = self.store_relational(
                cohort,
                definitions.all_features(block_names(self.tables.course())),
                matrix_name,
            )
        else:
            matrix = self.store_relational(
                cohort, definitions.resolve_features(RELATIONAL_FEATURES)
            )
        return matrices.select_features(matrix, feature_names)


def load_step_weights(workspace: Workspace, interactions: DataFrame) -> DataFrame:
    """Load the stored step weights, fitting them on ``interactions`` only if no complete table exists."""
    return workspace.read_or_build(
        STEP_WEIGHTS, lambda: steps.step_weights(interactions)
    )


def assemble_dataset(
    tables: Tables,
    workspace: Workspace,
    recipe: Recipe,
    name: str,
    cohorts: Sequence[str] = COHORTS,
) -> Dataset:
    """Build a recipe's feature blocks concurrently and join them to the labels. Raises unless all joins are one-to-one.

    Missing relational values are filled with -1. If the recipe does not provide them, imputation means are computed
    across all ``cohorts`` and step weights come from the training cohort.
    """
    matrix_store = FeatureMatrices(tables, workspace, recipe.options)
    block_workspace = workspace.child(f"{name}_dataset")
    weights = recipe.weights
    if recipe.score_slots and weights is None:
        weights = load_step_weights(workspace, tables.interactions(TRAIN))

    def build_labels(cohort: str) -> DataFrame:
        interactions = tables.interactions(cohort)
        users = (
            completion_flags(interactions, recipe.completion)
            if cohort == TRAIN
            else get_distinct_users(interactions)
        )
        return block_workspace.write(f"labels/{cohort}", users)

    def build_counts(cohort: str) -> DataFrame:
        columns = [
            *(BASELINE_FEATURES if recipe.counts else ()),
            *(ratio_columns() if recipe.ratios else ()),
        ]
        summary = summarize_users(matrix_store.early_per_log(cohort))
        return block_workspace.write(
            f"counts/{cohort}", summary.select("user_id", *columns)
        )

    def build_scores(cohort: str) -> DataFrame:
        early_df = matrix_store.early(cohort)
        columns = [f"score_{slot + 1:02d}" for slot in range(recipe.score_slots)]
        matrix = steps.dense_scores(
            get_distinct_users(early_df),
            steps.count_passes(early_df),
            weights,
            recipe.scored_steps,
        )
        return block_workspace.write(
            f"scores/{cohort}", steps.expand_score_columns(matrix, columns)
        )

    def build_relational(cohort: str) -> DataFrame:
        return matrices.to_numeric_matrix(
            matrix_store.load(recipe.relational_matrix, cohort, recipe.relational)
        )

    block_specs = {
        "label": (True, build_labels),
        "series": (
            recipe.series,
            lambda cohort: matrix_store.load(SERIES, cohort, recipe.series),
        ),
        "relational": (recipe.relational, build_relational),
        "count": (recipe.counts or recipe.ratios, build_counts),
        "score": (recipe.score_slots, build_scores),
    }
    builders = {
        block: partial(for_both_cohorts, tables.spark, build, cohorts)
        for block, (enabled, build) in block_specs.items()
        if enabled
    }
    blocks = dict(zip(builders, run_concurrently(tables.spark, *builders.values())))
    means = recipe.means
    if recipe.series:
        if means is None:
            means = matrices.column_means(
                blocks["series"], matrices.columns_of_type(blocks["series"], "double")
            )
        blocks["series"] = matrices.fill_missing(blocks["series"], means)
    features = tuple(
        column
        for block in list(blocks.values())[1:]
        for column in block.columns
        if column not in KEYS
    )
    return Dataset(
        matrices.join_feature_blocks(blocks, KEYS),
        features,
        replace(recipe, means=means or {}, weights=weights),
    )


BASELINE_RECIPE = Recipe(counts=True)
AUTO_RECIPE = Recipe(MODEL_SERIES, MODEL_RELATIONAL)


def build_final_recipe(tables: Tables) -> Recipe:
    """Build a recipe with the generated features, the ratios and scores for the course's first 15 graded steps."""
    graded_steps = first_graded_steps(tables.course(), SCORED_STEPS)
    return replace(
        AUTO_RECIPE, ratios=True, scored_steps=graded_steps, score_slots=SCORED_STEPS
    )


def build_synthesis_recipe(tables: Tables) -> Recipe:
    """Build a recipe with all series and relational features. String features are excluded from the dataset."""
    features = definitions.all_features(block_names(tables.course()))
    return Recipe(
        tuple(series.SERIES_FEATURES),
        [feature.name for feature in features],
        SYNTHESIZED,
    )


def read_selected(workspace: Workspace, name: str) -> list:
    """Read the features or steps confirmed by a selection job as a sorted list."""
    return sorted(row[0] for row in workspace.read(name).collect())


def build_selected_recipe(workspace: Workspace) -> Recipe:
    """Build a recipe like :func:`build_final_recipe`, using the selected features and steps instead of the defaults."""
    feature_names = read_selected(workspace, SELECTED_FEATURES)
    step_ids = read_selected(workspace, SELECTED_STEPS)
    series_names = [name for name in feature_names if name in series.SERIES_FEATURES]
    relational_names = [name for name in feature_names if name not in series_names]
    return Recipe(
        series_names,
        relational_names,
        ratios=True,
        scored_steps=step_ids,
        score_slots=len(step_ids),
    )
