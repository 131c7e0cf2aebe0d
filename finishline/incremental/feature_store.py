"""A feature table that supports schema evolution across successive cohorts."""

from pyspark.sql import DataFrame

from finishline.errors import DataError
from finishline.incremental.batches import AppendTable, BatchId, KeyedTable
from finishline.operators.matrices import nan_to_null, split_duplicate_keys
from finishline.sources.workspace import Workspace


class FeatureStore(KeyedTable):
    """Stores one row per user, fully replaced on upsert. Columns are matched by name and new columns are added.

    If a user has multiple rows in one feature matrix, those rows are quarantined instead of merged.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.quarantine = AppendTable(workspace.child("quarantine"))

    def changes(self, batch_id: BatchId, batch_df: DataFrame) -> DataFrame:
        """Return rows with a unique key and quarantine the rest. Raises ``DataError`` if a column's type changed."""
        stored_types = dict(self.read().dtypes) if self.batches() else {}
        if type_mismatches := {
            name: dtype
            for name, dtype in batch_df.dtypes
            if stored_types.get(name, dtype) != dtype
        }:
            raise DataError(f"columns have changed their type: {type_mismatches}")
        unique_df, duplicates_df = split_duplicate_keys(batch_df)
        self.quarantine.append(batch_id, duplicates_df)
        return nan_to_null(unique_df)
