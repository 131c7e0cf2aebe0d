"""Working directories for job tables on shared storage. Supports any Hadoop-compatible file system."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finishline.session import map_concurrently, create_small_dataframe

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
WORKSPACE_MARKER = "_FINISHLINE_WORKSPACE"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="finishline-"))
    return spark.sparkContext.getCheckpointDir()


@dataclass(frozen=True)
class Workspace:
    """A directory of named Parquet tables. A table is visible only after its write is committed."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """Open the workspace at ``root``, or create one in the checkpoint directory by default.

        Jobs overwrite their previous output, so a non-empty directory that is not a workspace is rejected.
        """
        root = str(root or f"{shared_folder(spark)}/finishline-{uuid.uuid4().hex}")
        file_system, marker = _resolve_hadoop_path(spark, f"{root}/{WORKSPACE_MARKER}")
        if not file_system.exists(marker):
            if (
                path_exists(spark, root)
                and file_system.listStatusIterator(marker.getParent()).hasNext()
            ):
                raise FileExistsError(
                    f"{root} is neither empty nor a workspace; choose another work folder"
                )
            file_system.createNewFile(marker)
            log.info("new work folder: %s", root)
        return cls(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        """Return the path of the named table or subdirectory."""
        return f"{self.root}/{name}"

    def child(self, name: str) -> "Workspace":
        """Return a nested workspace."""
        return Workspace(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return path_exists(self.spark, f"{self.path(name)}/{SUCCESS_MARKER}")

    def tables(self) -> list[str]:
        """Return the sorted names of the committed tables directly under the workspace root."""
        file_system, marker_glob = _resolve_hadoop_path(
            self.spark, f"{self.root}/*/{SUCCESS_MARKER}"
        )
        return sorted(
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(marker_glob) or ()
        )

    def partitions(self, name: str, column: str) -> list[str]:
        """Return a table's partition values for ``column``, as they appear in the directory names."""
        file_system, partition_glob = _resolve_hadoop_path(
            self.spark, f"{self.path(name)}/{column}=*"
        )
        return [
            status.getPath().getName().partition("=")[2]
            for status in file_system.globStatus(partition_glob) or ()
        ]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, raising if it is missing or partially written."""
        if not self.has(name):
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return self.spark.read.load(self.path(name), "parquet", schema)

    def write(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table in overwrite mode and return it read back from storage."""
        writer = table.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return self.read(name, table.schema)

    def write_json(self, name: str, values: Mapping) -> None:
        """Write a small mapping of settings as a single-row table containing JSON."""
        self.write(
            name,
            create_small_dataframe(self.spark, [(json.dumps(values),)], "json string"),
        )

    def read_json(self, name: str) -> dict:
        """Read the settings written by :meth:`write_json`."""
        return json.loads(self.read(name).first().json)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return dict(
            zip(
                tables,
                map_concurrently(
                    self.spark, lambda name: self.write(name, tables[name]), tables
                ),
            )
        )

    def stage(self, table: DataFrame) -> DataFrame:
        """Materialize an intermediate table to truncate its lineage and survive executor loss."""
        return self.write(f"stage-{uuid.uuid4().hex}", table)

    def read_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it has been committed; otherwise build and write it."""
        return self.read(name) if self.has(name) else self.write(name, build())


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Workspace]:
    """Create a temporary workspace for intermediate tables and delete it on exit."""
    scratch = Workspace(
        spark, f"{shared_folder(spark)}/finishline-scratch-{uuid.uuid4().hex}"
    )
    file_system, scratch_dir = _resolve_hadoop_path(spark, scratch.root)
    file_system.mkdirs(scratch_dir)
    try:
        yield scratch
    finally:
        file_system.delete(scratch_dir, True)
