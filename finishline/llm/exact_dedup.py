"""Exact deduplication with a stateful streaming query, using only DataFrame functions.

State is stored in RocksDB and never expires. For each digest it holds the canonical row's id and locator (file path
and row index), but no text. When a later row matches a known digest, both texts are fetched by locator and compared
in full, so a hash collision never causes a document to be dropped.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finishline.errors import DataError
from finishline.llm.documents import (
    document_key,
    filter_documents_by_key,
    null_to_empty,
)
from finishline.llm.runs import persist_result, session_settings, staging
from finishline.operators.skew import Stage, lookup_join
from finishline.session import create_small_dataframe
from finishline.sources.workspace import Workspace, scratch_space

_SOURCE_SCHEMA = "doc_id bigint, text string"
_ENTRY_TYPE = "struct<arrived: timestamp, unnamed: boolean, doc_id: bigint, locator: struct<file: string, row: bigint>>"
_DECISION_SCHEMA = f"key struct<doc_id: bigint, version: bigint>, digest string, entry {_ENTRY_TYPE}, keeper {_ENTRY_TYPE}"

# Matches any run of ASCII whitespace that is not already a single space.
_IRREGULAR_SPACE = r"(?:[\x09-\x0D]|\x20[\x20\x09-\x0D])[\x20\x09-\x0D]*"

# A Spark bitmap is 4 KB, so each broadcast is about 64 MB and covers up to half a billion rows.
_ROWS_PER_BITMAP = 32_768
BITMAPS_PER_BROADCAST = 16_384

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "64",
    f"{_STATE_STORE_PREFIX}.rocksdb.writeBufferSizeMB": "8",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise RocksDB preallocates megabytes of disk per partition, regardless of state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as lowercase hex."""
    return F.sha2(content, 256)


def _normalized_text() -> Column:
    return F.regexp_replace(null_to_empty("text"), _IRREGULAR_SPACE, " ")


def _locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _bitmap_position() -> dict[str, Column]:
    """Map ``locator`` to its bitmap key (``file`` and row bucket ``stretch``) and its ``bit`` position."""
    row = F.col("locator.row")
    return {
        "file": F.col("locator.file"),
        "stretch": F.floor(row / _ROWS_PER_BITMAP),
        "bit": row % _ROWS_PER_BITMAP,
    }


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, (bit % 8).cast("int")) == 1


def _group_files(
    bitmaps_per_file: Iterable[tuple[str, int]], max_bitmaps: int
) -> Iterator[list[str]]:
    """Yield groups of files with at most ``max_bitmaps`` bitmaps. A file over the limit gets its own group."""
    group, total_bitmaps = [], 0
    for file_path, num_bitmaps in bitmaps_per_file:
        if group and total_bitmaps + num_bitmaps > max_bitmaps:
            yield group
            group, total_bitmaps = [], 0
        group.append(file_path)
        total_bitmaps += num_bitmaps
    yield group


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Incrementally deduplicate ``source``, a Parquet file or an append-only directory of immutable Parquet files.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Among duplicates, the row from the earliest micro-batch is kept, so decisions are never retracted. Within a batch,
    ties are broken by smallest id (nulls last), then by position in the file. Other columns are ignored.
    State and decisions are stored in ``workspace``, so a later run can resume from it.
    """

    source: str
    workspace: Workspace
    digest: Callable[[Column], Column] = sha256
    bitmaps_per_broadcast: int = BITMAPS_PER_BROADCAST

    def _pattern(self) -> str:
        """Return the source path as a glob, since a streaming read would otherwise treat it as a directory."""
        parent, sep, name = re.sub(
            r"[\\{}\[\]*?,]", r"\\\g<0>", self.source.rstrip("/")
        ).rpartition("/")
        return f"{parent}{sep}{{{name}}}"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, e.g. with ``processingTime="10 minutes"``. Each micro-batch reads all new files."""
        spark = self.workspace.spark
        arrival_time = F.current_timestamp().alias("arrived")
        is_null_id = F.col("doc_id").isNull().alias("unnamed")
        entry = F.struct(arrival_time, is_null_id, "doc_id", _locator()).alias("entry")
        source_df = spark.readStream.schema(_SOURCE_SCHEMA).parquet(self._pattern())
        new_rows = source_df.select(
            document_key(), self.digest(_normalized_text()).alias("digest"), entry
        )
        state = new_rows.groupBy("digest").agg(
            F.min("entry").alias("entry"), F.count("*").alias("seen")
        )
        writer = (
            new_rows.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.workspace.path("state"))
            .foreachBatch(self._decide)
        )
        # An availableNow query is about to stop, so unload its state stores to free memory for later jobs.
        unload_conf = {
            f"{_STATE_STORE_PREFIX}.unloadOnCommit": str(
                "availableNow" in trigger
            ).lower()
        }
        with session_settings(spark, _ROCKSDB_STATE_CONF | unload_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> "StreamingDeduplicator":
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def _fetch(self, locators: DataFrame, stage: Stage) -> DataFrame:
        """Fetch the ``content`` for each distinct ``locator``, reading only the referenced files, once each.

        The requested row positions are broadcast as bitmaps, for a bounded group of files at a time, and filtered
        map-side. Other texts are never shuffled, regardless of how many rows are requested.
        """
        buckets = locators.withColumns(_bitmap_position()).groupBy("file", "stretch")
        bitmaps = stage(buckets.agg(F.bitmap_construct_agg("bit").alias("bitmap")))
        file_stats = (
            bitmaps.groupBy("file")
            .agg(F.count("*"), F.sum(F.bitmap_count("bitmap")).alias("rows"))
            .collect()
        )
        source_df = locators.sparkSession.read.schema(_SOURCE_SCHEMA).parquet(
            self._pattern()
        )

        def read_file_group(files: list[str]) -> DataFrame:
            rows = source_df.filter(F.col("_metadata.file_path").isin(files)).select(
                _locator(), "text"
            )
            group_bitmaps = F.broadcast(bitmaps.filter(F.col("file").isin(files)))
            joined = rows.withColumns(_bitmap_position()).join(
                group_bitmaps, ["file", "stretch"]
            )
            matched = joined.filter(_is_set(F.col("bitmap"), F.col("bit")))
            return stage(matched.select("locator", _normalized_text().alias("content")))

        file_groups = _group_files(
            sorted(row[:2] for row in file_stats), self.bitmaps_per_broadcast
        )
        contents = reduce(DataFrame.union, map(read_file_group, file_groups))
        if contents.count() != sum(row.rows for row in file_stats):
            raise DataError(
                f"a file of {self.source} was changed or removed after it had been read"
            )
        return contents

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the canonical row (``keeper``) for each row in a micro-batch. Idempotent on replay."""
        with staging(batch_df.sparkSession) as stage:
            batch_df = stage(batch_df)
            new_rows = batch_df.filter("seen IS NULL").drop("seen")
            repeated_digests = stage(
                batch_df.filter("seen > 1").select(
                    "digest", F.col("entry").alias("keeper")
                )
            )
            joined = lookup_join(new_rows, repeated_digests, ["digest"], "left")
            decisions = stage(
                joined.withColumn("keeper", F.coalesce("keeper", "entry"))
            )

            matches = decisions.filter("entry != keeper").selectExpr(
                "entry", "entry.locator", "keeper.locator AS `of`"
            )
            contents = self._fetch(
                matches.select(F.explode(F.array("locator", "of")).alias("locator")),
                stage,
            )
            text_pairs = lookup_join(
                stage(matches.join(contents, "locator")),
                contents.toDF("of", "original"),
                ["of"],
            )
            collisions = stage(
                text_pairs.filter("content != original").select("entry", "content")
            )
            if not collisions.isEmpty():
                decisions = decisions.join(
                    self._settle(collisions, batch_id, stage), "entry", "left"
                )
                decisions = decisions.withColumn(
                    "keeper", F.coalesce("true_keeper", "keeper")
                )
            self.workspace.write(
                f"decisions/{batch_id:010}",
                decisions.select("key", "digest", "entry", "keeper"),
            )

    def _settle(self, collisions: DataFrame, batch_id: int, stage: Stage) -> DataFrame:
        """Resolve hash collisions by storing the colliding rows and matching on full content across batches."""
        store = self.workspace.child("collisions")
        store.write(
            f"{batch_id:010}",
            collisions.groupBy("content").agg(F.min("entry").alias("entry")),
        )
        all_collisions = collisions.sparkSession.read.parquet(
            *map(store.path, store.tables())
        )
        canonical_rows = stage(
            all_collisions.groupBy("content").agg(F.min("entry").alias("true_keeper"))
        )
        return lookup_join(collisions, canonical_rows, ["content"]).drop("content")

    def _decided(self) -> DataFrame:
        store = self.workspace.child("decisions")
        spark = self.workspace.spark
        paths = [store.path(name) for name in store.tables()]
        return (
            spark.read.schema(_DECISION_SCHEMA).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], _DECISION_SCHEMA)
        )

    def kept_keys(self) -> DataFrame:
        """Return the document ``key`` of each canonical row."""
        return self._decided().filter("entry = keeper").select("key")

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row."""
        decisions = self._decided().withColumn("group", F.col("keeper.locator"))
        counts = persist_result(
            decisions.filter("entry != keeper")
            .groupBy("group")
            .agg(F.count("*").alias("copies"))
        )
        return lookup_join(decisions, counts, ["group"], "left").select(
            "entry.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            (F.coalesce("copies", F.lit(0)) + 1).alias("group_size"),
            (F.col("entry") == F.col("keeper")).alias("kept"),
            "digest",
            "entry.locator",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` as a single batch, preserving all columns.

    See :class:`StreamingDeduplicator` for null handling and tie-breaking. Empty input returns an empty DataFrame.
    """
    with scratch_space(docs.sparkSession) as scratch:
        scratch.write(
            "arrivals",
            docs.select(
                F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
            ),
        )
        deduplicator = StreamingDeduplicator(
            scratch.path("arrivals"), scratch.child("stream")
        ).catch_up()
        return filter_documents_by_key(docs, persist_result(deduplicator.kept_keys()))
