"""Jobs that compute course step funnels, weights, and statistics as of each user's cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.datasets import STEP_WEIGHTS, load_step_weights
from finishline.operators import asof, course, gaps, steps
from finishline.operators.matrices import union_tables, union_cohorts
from finishline.schema import LOG_NUMBERS, TRAIN
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace

ENRICHMENT_COLUMNS = (
    "lesson_id",
    "section_id",
    "step_position",
    "section_position",
    "step_block_name",
    "step_worth",
    "step_actions_submit",
    "step_correct_ratio",
    "step_block_video_duration",
    "lesson_time_to_complete",
    "lesson_passed_by",
    "section_title",
)


def _materialize_step_weights(interactions: DataFrame) -> DataFrame:
    """Materialize the step weights as a table so that Spark has size statistics for them."""
    return load_step_weights(Workspace.open(interactions.sparkSession), interactions)


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's distinct user count per funnel stage and its pass rate."""
    return steps.funnel(Tables(spark, data_dir).interactions())


def approx_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the step funnel with about 1% error, without shuffling user IDs."""
    return steps.approximate_funnel(Tables(spark, data_dir).interactions())


def stored_step_weights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the step weights for the training and then the scoring cohort, flagging whether they were already stored.

    Only the first call computes and writes them, so both cohorts are scored on the same scale.
    """
    workspace = Workspace.open(spark, work_dir)
    cohort_weights = []
    for call_no, interactions in enumerate(
        Tables(spark, data_dir).cohorts().values(), start=1
    ):
        from_store = workspace.has(STEP_WEIGHTS)
        weights = load_step_weights(workspace, interactions)
        cohort_weights.append(
            weights.select(
                F.lit(call_no).alias("call_no"),
                "*",
                F.lit(from_store).alias("from_store"),
            )
        )
    return union_tables(cohort_weights)


def user_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per user and step over each user's first two days."""
    return steps.early_step_counts(Tables(spark, data_dir).interactions())


def user_step_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both cohorts' passes in the early window, using step weights from the training logs only."""
    cohorts = Tables(spark, data_dir).cohorts()
    weights = _materialize_step_weights(cohorts[TRAIN])
    return union_cohorts(
        {cohort: steps.step_scores(df, weights) for cohort, df in cohorts.items()}
    )


def user_step_score_matrix(
    spark: SparkSession, data_dir: str, max_steps: int = steps.MAX_MATRIX_STEPS
) -> DataFrame:
    """Return step scores as one dense array per user, in step order. The column's metadata lists its ``features``.

    Fails if the logs have more than ``max_steps`` steps, since each adds a feature name and an element to every array.
    """
    interactions = Tables(spark, data_dir).interactions()
    return steps.score_matrix(
        interactions,
        _materialize_step_weights(interactions),
        steps.distinct_steps(interactions, max_steps),
    )


def step_scores_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passes in the early window using weights as of the user's cutoff, to prevent data leakage."""
    return asof.leak_free_step_scores(Tables(spark, data_dir).interactions())


def step_stats_asof(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """For each step in a user's early window, aggregate all users' traffic on it as of that user's cutoff."""
    interactions = Tables(spark, data_dir).interactions()
    workspace = Workspace.open(spark, work_dir)
    statistics = asof.ASOF_MEASURES + asof.ASOF_USERS
    visit_summaries = workspace.write("stays", asof.summarize_step_visits(interactions))
    staging_names = iter(["stay_lengths", "modal_user_contenders"])
    history = asof.step_history(
        interactions,
        statistics,
        lambda df: workspace.write(next(staging_names), df),
        visit_summaries,
    )
    return asof.with_step_statistics(
        asof.get_steps_before_cutoff(visit_summaries), history
    )


def approx_step_stats_asof(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Approximate each step's row and user counts as of each user's cutoff.

    Cheaper than ``step_stats_asof``. Counts may be up to six hours stale but never include data after the cutoff.
    """
    interactions = Tables(spark, data_dir).interactions()
    visit_summaries = Workspace.open(spark, work_dir).write(
        "stays", asof.summarize_step_visits(interactions)
    )
    return asof.with_lagged_step_counts(
        asof.get_steps_before_cutoff(visit_summaries), interactions, visit_summaries
    )


def step_traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interaction with the time since the previous one on the same step, and the previous user."""
    gaps_df = gaps.with_traffic_gaps(
        Tables(spark, data_dir).interactions(), Workspace.open(spark).stage
    )
    return gaps_df.select(*LOG_NUMBERS, "action", "gap_seconds", "previous_user_id")


def enrich_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each interaction with the main attributes of its step, lesson and section."""
    tables = Tables(spark, data_dir)
    return course.with_course(
        tables.interactions().drop("log"), tables.course(), ENRICHMENT_COLUMNS
    )


def normalize_entities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the user, interaction, step, lesson and section tables under ``entities``, and return an entity summary."""
    tables = Tables(spark, data_dir)
    entities = course.normalize(tables.interactions(), tables.course())
    stored_tables = (
        Workspace.open(spark, work_dir).child("entities").write_all(entities._asdict())
    )
    return course.summarize_entities(course.Entities(**stored_tables))
