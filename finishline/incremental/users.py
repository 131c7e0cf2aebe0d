"""Per-user tables updated incrementally from interaction log batches, which may arrive out of order.

Each table keeps just enough state to handle late-arriving rows, and recomputes only the users
affected by a batch. After any sequence of batches, the result matches a full recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finishline.functions.actions import is_logged_action
from finishline.incremental.batches import (
    AppendTable,
    BatchId,
    BucketedLog,
    KeyedTable,
    batch_name,
)
from finishline.models.forest import CompletionModel
from finishline.operators.activity import (
    BASELINE_FEATURES,
    action_counts,
    merge_partial_counts,
    event_day,
)
from finishline.operators.early import (
    LOG_CUTOFFS,
    own_log_cutoff,
    filter_to_cutoff,
    user_cutoffs,
)
from finishline.operators.interactions import get_distinct_users
from finishline.operators.labels import LABEL
from finishline.operators.skew import lookup_join
from finishline.schema import COMPLETION_THRESHOLD, EARLY_WINDOW
from finishline.sources.workspace import Workspace


def _first_solves(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "step_id").agg(F.min("timestamp").alias("timestamp"))


def _record_solves(
    solve_log: BucketedLog,
    previous_batches: Sequence[str],
    batch_id: BatchId,
    batch: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Append the batch's solves to the log and return the first solve time per step for each of ``users``."""
    new_solves = solve_log.write(
        batch_name(batch_id),
        _first_solves(batch.filter(is_logged_action("correct"))),
        previous_batches,
    )
    return (
        _first_solves(new_solves.unionByName(solve_log.read(previous_batches, users)))
        if previous_batches
        else new_solves
    )


class BaselineFeatureTable(KeyedTable):
    """Baseline features per user, with the user's window cutoff in each log.

    The state holds counts per user and second, only for seconds within the window. This is sufficient
    because a late row can only move a cutoff earlier, so rows past it never re-enter the window. For the
    same reason, users whose new rows are all past their cutoffs are skipped.
    """

    def __init__(self, workspace: Workspace, window: int = EARLY_WINDOW):
        super().__init__(workspace)
        self.window = window
        self._cutoffs = AppendTable(workspace.child("cutoffs"))
        self._changed = AppendTable(workspace.child("changed"))
        self._seconds = BucketedLog(workspace.child("seconds"), "user_id")

    def _current_cutoffs(self, batch: DataFrame) -> DataFrame:
        """Return the earlier of the stored and batch-derived cutoffs for each user in the batch."""
        cutoffs = user_cutoffs(batch, self.window).select("user_id", *LOG_CUTOFFS)
        if not self.batches():
            return cutoffs
        candidates = (
            self.read(get_distinct_users(batch))
            .select(*cutoffs.columns)
            .unionByName(cutoffs)
        )
        return candidates.groupBy("user_id").agg(
            *(F.min(name).alias(name) for name in LOG_CUTOFFS)
        )

    def changes(self, batch_id: BatchId, batch: DataFrame) -> DataFrame:
        """Recompute features for the users with a new row within their window."""
        previous_batches = self.batches()
        cutoffs = self._cutoffs.append(batch_id, self._current_cutoffs(batch))
        by_second = filter_to_cutoff(batch, cutoffs, own_log_cutoff()).groupBy(
            "user_id", "log", "timestamp"
        )
        partial_counts = self._seconds.write(
            batch_name(batch_id), by_second.agg(*action_counts()), previous_batches
        )

        changed_users = self._changed.append(
            batch_id,
            cutoffs.join(get_distinct_users(partial_counts), "user_id", "left_semi"),
        )
        if previous_batches:
            partial_counts = partial_counts.unionByName(
                self._seconds.read_buckets(previous_batches, changed_users)
            )
        history = lookup_join(partial_counts, changed_users, ["user_id"], hashed=True)
        window_counts = history.filter(F.col("timestamp") <= own_log_cutoff())
        return merge_partial_counts(window_counts, cutoffs.columns, event_day()).select(
            "user_id", *BASELINE_FEATURES, *LOG_CUTOFFS
        )


class BaselineDatasetTable(BaselineFeatureTable):
    """The baseline features together with the label."""

    def __init__(
        self,
        workspace: Workspace,
        window: int = EARLY_WINDOW,
        threshold: int = COMPLETION_THRESHOLD,
    ):
        super().__init__(workspace, window)
        self.threshold = threshold
        self._solves = BucketedLog(workspace.child("solves"), "user_id", _first_solves)

    def changes(self, batch_id: BatchId, batch: DataFrame) -> DataFrame:
        """Return features and labels for every user in the batch, since a row past the cutoff can change a label."""
        features = super().changes(batch_id, batch)
        batch_users = self._cutoffs.read([batch_id])
        if self.batches():
            unchanged_users = batch_users.join(
                self._changed.read([batch_id]), "user_id", "left_anti"
            )
            features = features.unionByName(self.read(unchanged_users).drop(LABEL))
        solves = _record_solves(
            self._solves, self.batches(), batch_id, batch, batch_users
        )
        labels = solves.groupBy("user_id").agg(
            (F.count("*") > self.threshold).alias(LABEL)
        )
        return features.join(labels, "user_id", "left").fillna({LABEL: False})


class PredictionTable(BaselineFeatureTable):
    """The baseline features together with the score from a fitted model."""

    def __init__(
        self, workspace: Workspace, model: CompletionModel, window: int = EARLY_WINDOW
    ):
        super().__init__(workspace, window)
        self.model = model

    def changes(self, batch_id: BatchId, batch: DataFrame) -> DataFrame:
        """Return updated features and scores for the users whose features the batch changes."""
        return self.model.score(super().changes(batch_id, batch))


class FinisherTable(KeyedTable):
    """Users who have completed the course, with their ``solved_steps`` count and ``completed_at`` timestamp."""

    def __init__(self, workspace: Workspace, threshold: int = COMPLETION_THRESHOLD):
        super().__init__(workspace)
        self.threshold = threshold
        self._solves = BucketedLog(workspace.child("solves"), "user_id", _first_solves)

    def changes(self, batch_id: BatchId, batch: DataFrame) -> DataFrame:
        """Return the users who solved a step in this batch and have completed the course."""
        solvers = get_distinct_users(batch.filter(is_logged_action("correct")))
        solves = _record_solves(self._solves, self.batches(), batch_id, batch, solvers)
        completion_time = F.when(
            F.col("place") == self.threshold + 1, F.col("timestamp")
        )
        return (
            solves.withColumn(
                "place",
                F.row_number().over(Window.partitionBy("user_id").orderBy("timestamp")),
            )
            .groupBy("user_id")
            .agg(
                F.count("*").alias("solved_steps"),
                F.max(completion_time).alias("completed_at"),
            )
            .filter(F.col("solved_steps") > self.threshold)
        )
