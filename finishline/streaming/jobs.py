"""Streaming jobs. Each incrementally updates a table and can be restarted from its workspace.

Data can arrive weeks late and must still be counted, so no watermarks are used. Instead, state is
limited to what late data can still change. Running totals are kept in Spark's state store after partial
aggregation. Results that late data can invalidate are recomputed from compact persisted history.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finishline.datasets import load_model_window
from finishline.incremental.batches import BatchId, KeyedTable
from finishline.incremental.deliveries import ArchiveTable, IngestionTable
from finishline.incremental.users import (
    BaselineFeatureTable,
    FinisherTable,
    PredictionTable,
)
from finishline.models.forest import CompletionModel
from finishline.operators.activity import action_counts, event_day, last_event_time
from finishline.operators.interactions import as_interactions, union_logs
from finishline.operators.steps import pass_rate
from finishline.schema import COMPLETION_THRESHOLD, EARLY_WINDOW, SUBMISSION
from finishline.sources.workspace import Workspace

_STAGES = ("discovered", "passed")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to a target table exactly once."""

    stream: DataFrame
    table: KeyedTable | IngestionTable
    output_mode: str = "append"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.apply(batch_id, batch):
            # This batch was committed before a restart, but must still run to update Spark's state store.
            batch.write.format("noop").mode("append").save()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.table.workspace.path("progress"))
            .foreachBatch(self._apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


class StepWeightTable(KeyedTable):
    """Pass rate and course metadata per step. Each batch contains the counts of new users per stage."""

    def __init__(self, workspace: Workspace, course: DataFrame):
        super().__init__(workspace, key="step_id")
        self.places = course.select("step_id", "lesson_id", "step_block_name")

    def changes(self, batch_id: BatchId, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for the steps in the batch, adding its counts to the stored totals."""
        counts = batch.withColumn("touched", F.lit(True))
        if self.batches():
            counts = (
                self.read()
                .select("step_id", *_STAGES)
                .unionByName(counts, allowMissingColumns=True)
            )
        return (
            counts.groupBy("step_id")
            .agg(
                F.max("touched").alias("touched"),
                *(F.sum(stage).alias(stage) for stage in _STAGES)
            )
            .filter("touched")
            .join(self.places, "step_id", "left")
            .select(*self.places.columns, *_STAGES, pass_rate().alias("step_weight"))
        )


def ingest_archives(archives: DataFrame, workspace: Workspace) -> StreamJob:
    """Extract incoming archives into an interaction table, quarantining corrupt or malformed data."""
    return StreamJob(archives, ArchiveTable(workspace))


def track_user_summary(
    events: DataFrame, submissions: DataFrame, workspace: Workspace
) -> StreamJob:
    """Maintain each user's last event time, action counts and active days. State holds one entry per user."""
    summary = (
        union_logs(events, submissions)
        .groupBy("user_id")
        .agg(
            last_event_time(),
            *action_counts(),
            F.size(F.collect_set(event_day())).cast("long").alias("day")
        )
    )
    return StreamJob(summary, KeyedTable(workspace), "update")


def track_baseline_features(
    events: DataFrame,
    submissions: DataFrame,
    workspace: Workspace,
    window: int = EARLY_WINDOW,
) -> StreamJob:
    """Maintain early-window features, shifting a user's window when a row with an earlier timestamp arrives."""
    return StreamJob(
        union_logs(events, submissions), BaselineFeatureTable(workspace, window)
    )


def track_completions(
    submissions: DataFrame, workspace: Workspace, threshold: int = COMPLETION_THRESHOLD
) -> StreamJob:
    """Maintain the table of users who completed the course. Late data can move a completion time earlier."""
    return StreamJob(
        as_interactions(submissions, SUBMISSION), FinisherTable(workspace, threshold)
    )


def track_step_weights(
    events: DataFrame, course: DataFrame, workspace: Workspace
) -> StreamJob:
    """Maintain exact distinct counts of the users who discovered and passed each step.

    A user is new to a stage if their first and last batch timestamps for it are equal. Unlike
    ``dropDuplicates``, this partially aggregates a high-volume user's rows before the shuffle.
    """
    is_stage_action = F.col("action").isin(*_STAGES)
    stage_events = events.select(
        "step_id",
        F.when(is_stage_action, F.col("action")).alias("stage"),
        F.when(is_stage_action, F.col("user_id")).alias("user_id"),
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        F.current_timestamp().alias("batch_time"),
    )
    user_stages = stage_events.groupBy("step_id", "stage", "user_id").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    counts = [
        F.when(F.col("is_new") & (F.col("stage") == stage), 1).alias(stage)
        for stage in _STAGES
    ]
    return StreamJob(
        user_stages.select("step_id", *counts),
        StepWeightTable(workspace, course),
        "update",
    )


def score_new_users(
    events: DataFrame, submissions: DataFrame, model_path: str, workspace: Workspace
) -> StreamJob:
    """Maintain per-user predictions from a saved baseline model, using the feature window it was trained on.

    The model is loaded once and never retrained.
    """
    table = PredictionTable(
        workspace,
        CompletionModel.load(model_path),
        load_model_window(workspace.spark, model_path),
    )
    return StreamJob(union_logs(events, submissions), table)
