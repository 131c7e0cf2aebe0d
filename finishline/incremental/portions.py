"""Resumable relational feature job that checkpoints each completed chunk."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.incremental.batches import AppendTable
from finishline.operators.early import early_rows
from finishline.operators.skew import spread
from finishline.relational.aggregates import aggregate_rows, aggregate_visits
from finishline.relational.definitions import Feature
from finishline.relational.matrix import (
    build_step_history,
    join_aggregation_results,
    plan_aggregation_passes,
    prepare_rows,
    split_by_grain,
    prepare_visits,
)
from finishline.schema import EARLY_WINDOW
from finishline.session import map_concurrently
from finishline.sources.workspace import Workspace


class ChunkedFeatureJob:
    """Computes features in ``portions`` chunks of users, persisting each chunk as it completes.

    Step statistics depend on all users, so they are computed once, in the first run, and persisted with
    the early-window rows, partitioned by chunk. Each chunk reads only its own partition, so chunks are
    consistent with each other and with an uninterrupted run even if the logs grow between runs.
    """

    def __init__(
        self,
        workspace: Workspace,
        features: Sequence[Feature],
        portions: int,
        window: int = EARLY_WINDOW,
    ):
        if portions < 1 or not features:
            raise ValueError("the job needs at least one portion and one feature")
        self.features = list(features)
        self.portions = portions
        self.window = window
        # Namespace the workspace by settings so that checkpoints from other configurations are never reused.
        settings_hash = hashlib.sha256(
            repr((portions, window, [feature.name for feature in features])).encode()
        )
        self.workspace = workspace.child(f"settings-{settings_hash.hexdigest()[:12]}")
        self._finished = AppendTable(self.workspace.child("portions"))

    def _run_numbers(self) -> dict[int, int]:
        """Map each completed chunk ID to the number of the run that wrote it."""
        name_parts = (name.split("-") for name in self._finished.batches())
        return {int(chunk_id): int(run_no) for _, chunk_id, _, run_no in name_parts}

    def pending(self) -> list[int]:
        """Return the IDs of the chunks that have not been fully written."""
        return sorted(set(range(self.portions)) - set(self._run_numbers()))

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        """Return a snapshot shared by all chunks, writing it on the first run, partitioned by ``portion``."""
        df = df.withColumn(
            "portion", F.pmod(F.xxhash64("user_id"), F.lit(self.portions)).cast("int")
        )
        if self.workspace.has(name):
            return self.workspace.read(name, df.schema)
        return self.workspace.write(name, df, partition_by=["portion"])

    def run(
        self,
        interactions: DataFrame,
        course: DataFrame | None,
        max_chunks: int | None = None,
    ) -> list[int]:
        """Compute the pending chunks, or only the first ``max_chunks`` of them, and return their IDs."""
        if max_chunks is not None and max_chunks < 1:
            raise ValueError("a run must be allowed at least one portion")
        chunk_ids = self.pending()[:max_chunks]
        if not chunk_ids:
            return []
        run_no = max(self._run_numbers().values(), default=0) + 1
        visit_features, row_features = split_by_grain(self.features)
        early_df = self._shared(
            "early", early_rows(interactions, self.window).drop("log")
        )
        visits_df = self._shared(
            "visits",
            prepare_visits(
                early_df,
                build_step_history(interactions, visit_features),
                course,
                visit_features,
            ),
        )

        def process_chunk(chunk_id: int) -> None:
            in_chunk = F.col("portion") == chunk_id
            aggregates = [
                aggregate_visits(spread(visits_df.filter(in_chunk), "user_id"), group)
                for group in plan_aggregation_passes(visit_features)
            ]
            aggregates += [
                aggregate_rows(
                    prepare_rows(early_df.filter(in_chunk), course, group), group
                )
                for group in plan_aggregation_passes(row_features)
            ]
            feature_matrix = join_aggregation_results(
                aggregates, self.features
            ).withColumn("run_no", F.lit(run_no))
            self._finished.append(f"portion-{chunk_id}-run-{run_no}", feature_matrix)

        map_concurrently(self.workspace.spark, process_chunk, chunk_ids, at_once=2)
        return chunk_ids

    def result(self) -> DataFrame:
        """Return one row per user with the features and the ``run_no`` that wrote it. Raises if a chunk is pending."""
        if pending := self.pending():
            raise RuntimeError(f"portions {pending} are not finished")
        return self._finished.read()
