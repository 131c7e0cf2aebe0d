"""Log tables with exactly-once ingestion of delivered files."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finishline.functions.actions import action_rank, known_action
from finishline.functions.clock import to_utc_date
from finishline.incremental.batches import AppendTable, BatchId, BucketedLog, batch_name
from finishline.operators.skew import lookup_join
from finishline.session import run_concurrently
from finishline.sources import log_text
from finishline.sources.workspace import Workspace, scratch_space


class IngestionTable(ABC):
    """Stores valid rows, quarantined lines and a ledger of ingested deliveries.

    A batch's ledger entry is written last and acts as its commit marker. Uncommitted rows are not
    visible to readers, so a failed batch can safely be retried.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.ledger = AppendTable(workspace.child("ledger"))
        self._taken = BucketedLog(workspace.child("taken"), "delivery_id")
        self._rows = AppendTable(workspace.child("rows"))
        self._quarantine = AppendTable(workspace.child("quarantine"))

    @abstractmethod
    def parse(self, deliveries: DataFrame) -> DataFrame:
        """Parse the deliveries into lines."""

    def rows_to_store(self, parsed_df: DataFrame) -> DataFrame:
        """Select the parsed lines to write to the table."""
        return log_text.valid_rows(parsed_df)

    def _new_deliveries(
        self, deliveries: DataFrame, prior_versions: list[str], scratch: Workspace
    ) -> DataFrame:
        """Return new deliveries, deduplicated by id. Only duplicates have their content shuffled."""
        id_counts = scratch.stage(deliveries.groupBy("delivery_id").count())
        if prior_versions:
            deliveries = deliveries.join(
                scratch.stage(self._taken.read(prior_versions, id_counts)),
                "delivery_id",
                "left_anti",
            )
        duplicate_ids = scratch.stage(id_counts.filter("count > 1"))
        deduplicated_df = deliveries.join(
            duplicate_ids, "delivery_id", "left_semi"
        ).dropDuplicates(["delivery_id"])
        return deliveries.join(duplicate_ids, "delivery_id", "left_anti").unionByName(
            deduplicated_df
        )

    def apply(self, batch_id: BatchId, deliveries: DataFrame) -> bool:
        """Ingest the deliveries that are not yet in the ledger. Return whether the batch was new."""
        prior_versions = self.ledger.batches()
        if batch_name(batch_id) in (
            version.partition("-")[2] for version in prior_versions
        ):
            return False
        version = f"{len(prior_versions):09d}-{batch_name(batch_id)}"

        with scratch_space(self.workspace.spark) as scratch:
            deliveries = self._new_deliveries(deliveries, prior_versions, scratch)
            parsed_df = scratch.stage(self.parse(deliveries))
            run_concurrently(
                self.workspace.spark,
                lambda: self._rows.append(version, self.rows_to_store(parsed_df)),
                lambda: self._quarantine.append(
                    version, log_text.rejected_lines(parsed_df)
                ),
                lambda: self._taken.write(
                    version, deliveries.select("delivery_id"), prior_versions
                ),
            )
            status_df = parsed_df.groupBy("delivery_id").agg(
                F.bool_or(F.col("status") == "ok").alias("usable")
            )
            self.ledger.append(
                version, status_df.join(deliveries.drop("content"), "delivery_id")
            )
        return True

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._rows.read(self.ledger.batches())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines and files with their ``delivery_id``."""
        return self._quarantine.read(self.ledger.batches())


class LogFileTable(IngestionTable):
    """A log table ingested from CSV files, where a redelivered file replaces its previous rows."""

    def parse(self, deliveries: DataFrame) -> DataFrame:
        """Parse the CSV files into lines."""
        return log_text.parse_files(deliveries)

    def read(self) -> DataFrame:
        """Read the rows from each file name's latest delivery with a valid header, across all batches."""
        batches = self.ledger.batches()
        df = self._rows.read(batches)
        latest_df = log_text.latest_deliveries(
            self.ledger.read(batches).filter("usable")
        )
        return lookup_join(df, latest_df, ["delivery_id"]).select(
            "file_name", *df.columns
        )


class ArchiveTable(IngestionTable):
    """An interaction table ingested from zip archives, with action ranks and dates. Keeps rows from every delivery."""

    def parse(self, deliveries: DataFrame) -> DataFrame:
        """Parse the archive members into lines."""
        return log_text.parse_archives(deliveries)

    def rows_to_store(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid rows with ``action_rank`` and ``day`` added and unknown actions set to null."""
        derived_columns = {
            "action": known_action(),
            "action_rank": action_rank(),
            "day": to_utc_date("timestamp"),
        }
        return (
            log_text.valid_rows(parsed_df).drop("member").withColumns(derived_columns)
        )
