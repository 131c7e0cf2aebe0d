"""Incremental tables stored as one Parquet directory per batch.

A batch is committed only when its write completes, and a committed batch is never rewritten. A failure
at any point therefore leaves the table at the last committed batch, and write cost scales with the
batch size rather than the table size. Assumes a single writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finishline.sources.workspace import Workspace

BatchId = int | str
COMPACTION_THRESHOLD = 8


def batch_name(batch_id: BatchId) -> str:
    """Validate a batch id and return it as a string for use in a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", str(batch_id)):
        raise ValueError(
            f"a batch id may hold only letters, digits, '_', '.' and '-', not {batch_id!r}"
        )
    return str(batch_id)


def _read_folders(workspace: Workspace, folders: Iterable[str]) -> DataFrame:
    paths = [workspace.path(folder) for folder in folders]
    if not paths:
        raise FileNotFoundError(f"no batch has been applied at {workspace.root}")
    return workspace.spark.read.parquet(*paths)


class AppendTable:
    """An append-only table written in batches."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def batches(self) -> list[str]:
        """Return the committed batch ids."""
        return self.workspace.tables()

    def append(self, batch_id: BatchId, rows: DataFrame) -> DataFrame:
        """Write a batch, overwriting any interrupted attempt, and return its rows read back from storage."""
        return self.workspace.write(batch_name(batch_id), rows)

    def read(self, batch_ids: Iterable[BatchId] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return _read_folders(
            self.workspace,
            self.batches() if batch_ids is None else map(batch_name, batch_ids),
        )


class BucketedLog:
    """A versioned append log, hash-bucketed by key so that reads scan only the buckets they need.

    Once a bucket has ``merge_every`` segments, the next version compacts them into one using ``merge``. This bounds
    the number of files per read as versions accumulate. The caller tracks which versions are committed and their
    order. The first version fixes the bucket count, which defaults to the cluster's default parallelism.
    """

    def __init__(
        self,
        workspace: Workspace,
        key: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        merge_every: int = COMPACTION_THRESHOLD,
        buckets: int | None = None,
    ):
        self.workspace = workspace
        self.key = key
        self.merge = merge
        self.merge_every = merge_every
        self._new_buckets = buckets or workspace.spark.sparkContext.defaultParallelism
        self._schemas = Workspace(workspace.spark, f"{workspace.root}_schemas")
        self._finished_parts: dict[str, list[str]] = {}

    def _parts(self, version: str) -> list[str]:
        """List the version's segments, each a partition named ``<kind>-<bucket>-of-<buckets>``."""
        return self.workspace.partitions(version, "_part")

    def _layers(self, versions: Sequence[str]) -> tuple[dict[int, list[str]], int]:
        """Return each bucket's active segment directories as of the given versions, and the bucket count."""
        segments = defaultdict(list)
        num_buckets = self._new_buckets
        for version in versions:
            if version not in self._finished_parts:
                self._finished_parts[version] = self._parts(version)
            for part in sorted(
                self._finished_parts[version],
                key=lambda name: not name.startswith("merged"),
            ):
                kind, bucket, _, num_buckets = part.split("-")
                if kind == "merged":
                    segments[int(bucket)].clear()
                segments[int(bucket)].append(f"{version}/_part={part}")
        return segments, int(num_buckets)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(buckets))

    def _read(self, folders: Iterable[str], schema_version: str) -> DataFrame:
        empty_df = self._schemas.read(schema_version)
        paths = [self.workspace.path(folder) for folder in folders]
        return (
            self.workspace.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def write(
        self, version: str, rows: DataFrame, prior_versions: Sequence[str]
    ) -> DataFrame:
        """Append rows after ``prior_versions``, overwriting any interrupted attempt, and read them back."""
        segments, num_buckets = self._layers(prior_versions)
        output_df = rows.withColumn("_part", F.lit("added"))
        if prior_versions:
            to_compact = [
                folder
                for folders in segments.values()
                if len(folders) >= self.merge_every
                for folder in folders
            ]
            existing_df = self._read(to_compact, prior_versions[-1])
            compacted_df = (
                self.merge(existing_df) if to_compact else existing_df.limit(0)
            ).withColumn("_part", F.lit("merged"))
            output_df = compacted_df.unionByName(output_df, allowMissingColumns=True)
        self._schemas.write(version, output_df.drop("_part").limit(0))
        bucketed_df = output_df.withColumn(
            "_part",
            F.concat_ws(
                "-", "_part", self._bucket(num_buckets), F.lit(f"of-{num_buckets}")
            ),
        )
        self.workspace.write(
            version, bucketed_df.hint("rebalance", "_part"), partition_by=["_part"]
        )
        return self._read(
            (
                f"{version}/_part={part}"
                for part in self._parts(version)
                if "added" in part
            ),
            version,
        )

    def read_buckets(
        self, versions: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given committed versions, optionally pruned to whole buckets for ``keys``. Rows are not shuffled."""
        if not versions:
            raise FileNotFoundError(
                f"no batch has been applied at {self.workspace.root}"
            )
        segments, num_buckets = self._layers(versions)
        if keys is None:
            return self._read(chain(*segments.values()), versions[-1])
        matching_buckets = keys.select(self._bucket(num_buckets)).distinct().collect()
        return self._read(
            chain(*(segments[bucket] for (bucket,) in matching_buckets)), versions[-1]
        )

    def read(self, versions: Sequence[str], keys: DataFrame | None = None) -> DataFrame:
        """Read the given committed versions, optionally filtered to ``keys``."""
        df = self.read_buckets(versions, keys)
        return (
            df
            if keys is None
            else df.join(keys.select(self.key), self.key, "left_semi")
        )


class KeyedTable:
    """A table with one row per key, updated by batch upserts.

    Each batch writes only its changed rows to a :class:`BucketedLog`, and reads return the latest row
    per key. Subclasses override :meth:`changes` to derive the upserts from a batch.
    """

    def __init__(
        self,
        workspace: Workspace,
        key: str = "user_id",
        merge_every: int = COMPACTION_THRESHOLD,
        buckets: int | None = None,
    ):
        self.workspace, self.key = workspace, key
        self._versions = workspace.child("table")
        self._log = BucketedLog(self._versions, key, self._newest, merge_every, buckets)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [folder.partition("-")[2] for folder in self._versions.tables()]

    def changes(self, batch_id: BatchId, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch, one per key."""
        return batch_df

    def apply(self, batch_id: BatchId, batch_df: DataFrame) -> bool:
        """Apply a batch unless its id is already committed. Return whether it was applied."""
        if batch_name(batch_id) in self.batches():
            return False
        prior_versions = self._versions.tables()
        upserts_df = self.changes(batch_id, batch_df).withColumn(
            "_version", F.lit(len(prior_versions))
        )
        self._log.write(
            f"{len(prior_versions):09d}-{batch_name(batch_id)}",
            upserts_df,
            prior_versions,
        )
        return True

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``keys``. Columns missing from a row's batch are null."""
        return self._newest(self._log.read(self._versions.tables(), keys)).drop(
            "_version"
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_version"))
        )
        return (
            versioned_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
