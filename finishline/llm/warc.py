"""Write pages to sharded, byte-for-byte reproducible WARC archives and read them back.

Records are range-partitioned into shards and sorted by URL and page id. Each shard is written by one task, which rolls
over to a new file when the compressed size would exceed the limit. Files are written under a temporary name and
renamed on completion, so task retries are idempotent. The manifest is written last and commits the archive; files
that it does not list are not part of the archive.

Executors open the files with PyArrow, so the folder must be on a file system supported by both PyArrow and Hadoop.
"""

import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.documents import MAX_DOC_ID, null_to_empty
from finishline.llm.runs import staging
from finishline.llm.warc_format import (
    INFO,
    RESPONSE,
    REVISIT,
    REVISIT_PROFILE,
    compress_record,
    build_http_header,
    extract_http_payload,
    read_records,
    record_id,
    encode_target_uri,
)
from finishline.operators.skew import Stage, lookup_join
from finishline.sources.workspace import Workspace

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, shard bigint, records bigint, bytes bigint, sha256 string, first_url string, last_url string"
_RECORD_FIELDS = {
    "file": "string",
    "record_id": "string",
    "record_type": "string",
    "page_id": "bigint",
    "url": "string",
    "payload_digest": "string",
    "refers_to": "string",
    "payload": "binary",
}
# For write parallelism, small archives are still split into up to this many shards, subject to a minimum shard size.
_SHARDS_FOR_SPEED = 256
_MIN_SHARD_BYTES = 64 << 10
_KEYS_PER_SHARD = 32
_MAX_SAMPLED_KEYS = 500_000
_SORTED_URL_CHARS = 200
_HEADER_BYTES = 500
_ROWS_AT_ONCE, _BYTES_AT_ONCE = 256, 8 << 20


@dataclass(frozen=True)
class WarcLayout:
    """File naming, sizing and deduplication settings for a WARC archive.

    Files are named ``<prefix>-<shard>-<number>.warc.gz`` and exceed ``max_file_bytes`` only when they hold a single
    oversized record. A shard holds up to roughly ``shard_bytes`` before compression. Pages have no capture timestamp,
    so all records use ``captured_at``. Payloads smaller than ``min_revisit_bytes`` are never deduplicated.
    """

    prefix: str = "pages"
    max_file_bytes: int = 1_000_000_000
    shard_bytes: int = 8 << 30
    min_revisit_bytes: int = 100
    captured_at: str = "1970-01-01T00:00:00Z"
    compression_level: int = 3


def _prepare_pages(pages: DataFrame) -> DataFrame:
    """Return each page with its ``payload``, payload ``digest`` and sort key (``order``)."""
    page_id = F.col("page_id").cast("long")
    url = null_to_empty("url")
    payload = null_to_empty("html").cast("binary")
    df = pages.select(
        page_id,
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    unsigned_id = F.coalesce(
        F.lpad(F.hex(F.col("page_id").bitwiseXOR(-MAX_DOC_ID - 1)), 16, "0"), F.lit("~")
    )
    tiebreaker = F.md5(F.concat("digest", "url"))
    return df.withColumn(
        "order",
        F.concat_ws(
            "\0", F.substring("url", 1, _SORTED_URL_CHARS), unsigned_id, tiebreaker
        ),
    )


def _find_revisits(index: DataFrame, layout: WarcLayout, stage: Stage) -> DataFrame:
    """For duplicate payloads, map each record's sort key (``order``) to the ``original`` that stores the payload."""
    eligible = index.filter(F.col("bytes") >= layout.min_revisit_bytes)
    original = F.min(
        F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    ).alias("original")
    duplicates = stage(
        eligible.groupBy("digest")
        .agg(original, F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    return (
        lookup_join(eligible, duplicates, ["digest"])
        .select("order", "original")
        .distinct()
    )


def _shard_boundaries(index: DataFrame, layout: WarcLayout) -> list[str]:
    """Compute shard boundaries as quantiles of a sample of sort keys.

    The sample takes the keys with the smallest hashes, so it is deterministic, unlike Spark's range sampling.
    """
    total_bytes = index.agg(F.sum(F.col("bytes") + _HEADER_BYTES)).first()[0] or 0
    num_shards = max(
        -(-total_bytes // layout.shard_bytes),
        min(total_bytes // _MIN_SHARD_BYTES, _SHARDS_FOR_SPEED),
        1,
    )
    sample = index.select("order").orderBy(F.xxhash64("order"), "order")
    keys = sorted(
        sample.limit(min(num_shards * _KEYS_PER_SHARD, _MAX_SAMPLED_KEYS))
        .toArrow()["order"]
        .to_pylist()
    )
    return sorted(
        {keys[len(keys) * shard // num_shards] for shard in range(1, num_shards)}
    )


def _assign_shard(order: Column, boundaries: list[str]) -> Column:
    @F.arrow_udf("int")
    def find_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    return find_shard(order)


def _build_page_record(
    page: dict, copy_index: int, original: dict | None, layout: WarcLayout
) -> bytes:
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": record_id(
            page["page_id"], page["url"], page["digest"], copy_index
        ),
        "WARC-Date": layout.captured_at,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = build_http_header(len(page["payload"]))
    original_id = (
        record_id(original["page_id"], original["url"], page["digest"], 0)
        if original
        else None
    )
    if original_id in (None, headers["WARC-Record-ID"]):
        return compress_record(
            headers, http_header + page["payload"], layout.compression_level
        )
    revisit_headers = {
        "WARC-Type": REVISIT,
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": layout.captured_at,
    }
    return compress_record(
        headers | revisit_headers, http_header, layout.compression_level
    )


def _iter_shard_records(
    rows: Iterable[dict], layout: WarcLayout
) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and compressed record of each page.

    A row with a null payload is a marker that carries the ``original`` for the following rows with the same sort key.
    """
    for _, group in groupby(rows, itemgetter("order")):
        original, copy_counter = None, count()
        for row in group:
            if row["payload"] is None:
                original = row["original"]
            else:
                yield row["url"], _build_page_record(
                    row, next(copy_counter), original, layout
                )


def _build_warcinfo_record(filename: str, layout: WarcLayout) -> bytes:
    headers = {
        "WARC-Type": INFO,
        "WARC-Record-ID": record_id(filename, layout.captured_at),
        "WARC-Date": layout.captured_at,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fields = b"software: finishline\r\nformat: WARC File Format 1.1\r\n"
    return compress_record(headers, fields, layout.compression_level)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_shards(
    folder: str, layout: WarcLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted rows into WARC files and yield one manifest entry per file."""
    fs, root = _resolve_filesystem(folder)
    chunks = (
        batch.slice(start, _ROWS_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), _ROWS_AT_ONCE)
    )
    for shard, rows in groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
    ):
        records = _iter_shard_records(rows, layout)
        file_counter = count()
        url, record = next(records)
        while record:
            name = f"{layout.prefix}-{shard:06}-{next(file_counter):05}.warc.gz"
            temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
            warcinfo = _build_warcinfo_record(name, layout)
            checksum = hashlib.sha256(warcinfo)
            size = len(warcinfo)
            num_records = 0
            first_url = url
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as output:
                output.write(warcinfo)
                while record and (
                    not num_records or size + len(record) <= layout.max_file_bytes
                ):
                    output.write(record)
                    checksum.update(record)
                    size, num_records, last_url = (
                        size + len(record),
                        num_records + 1,
                        url,
                    )
                    url, record = next(records, (None, None))
            fs.move(temp_path, f"{root}/{name}")
            entry = {
                "file": name,
                "shard": shard,
                "records": num_records,
                "bytes": size,
                "sha256": checksum.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"first_url": first_url, "last_url": last_url}]
            )


def _folder_uri(archive: Workspace) -> str:
    """Return the archive's fully qualified URI, so that PyArrow and Hadoop resolve the same location."""
    path = archive.spark._jvm.org.apache.hadoop.fs.Path(archive.root)
    return (
        path.getFileSystem(archive.spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _task_count(archive: Workspace) -> int:
    spark = archive.spark
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def write_warc(
    pages: DataFrame, archive: Workspace, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads are deduplicated: the smallest page id gets a response record and the rest get revisit records.
    Duplicates are found by digest, so payloads are shuffled only once. A complete archive is never overwritten.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Ties on id are broken by URL,
    null ids sort last, and duplicate rows each get a record. Extra columns are ignored. Empty input produces no WARC
    files.
    """
    if archive.has(MANIFEST):
        raise FileExistsError(f"{archive.root} already holds a complete archive")
    with staging(pages.sparkSession) as stage:
        records = _prepare_pages(pages)
        index = stage(
            records.withColumn("bytes", F.length("payload").cast("long")).drop(
                "payload"
            )
        )
        boundaries = _shard_boundaries(index, layout)
        num_tasks = min(len(boundaries) + 1, _task_count(archive))
        shards = (
            records.unionByName(
                stage(_find_revisits(index, layout, stage)), allowMissingColumns=True
            )
            .withColumn("shard", _assign_shard(F.col("order"), boundaries))
            .repartitionById(num_tasks, F.col("shard") % num_tasks)
            .sortWithinPartitions("shard", "order", F.col("payload").isNotNull())
        )
        manifest = shards.mapInArrow(
            partial(_write_shards, _folder_uri(archive), layout), _MANIFEST_SCHEMA
        )
        return archive.write(MANIFEST, manifest)


def _iter_file_rows(fs: FileSystem, root: str, entry: dict) -> Iterator[dict]:
    num_records = 0
    with fs.open_input_stream(
        f"{root}/{entry['file']}", compression=None, buffer_size=1 << 20
    ) as compressed:
        for headers, block in read_records(compressed):
            if headers["WARC-Type"] in (RESPONSE, REVISIT):
                num_records += 1
                yield {
                    "file": entry["file"],
                    "record_id": headers["WARC-Record-ID"],
                    "record_type": headers["WARC-Type"],
                    "page_id": (
                        int(headers["WARC-Page-ID"])
                        if "WARC-Page-ID" in headers
                        else None
                    ),
                    "url": headers["WARC-Target-URI"],
                    "payload_digest": headers["WARC-Payload-Digest"].removeprefix(
                        "sha256:"
                    ),
                    "refers_to": headers.get("WARC-Refers-To"),
                    "payload": (
                        extract_http_payload(block)
                        if headers["WARC-Type"] == RESPONSE
                        else None
                    ),
                }
    if num_records != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {num_records} records, but the manifest lists {entry['records']}"
        )


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    schema = pa.schema(
        (name, "int64" if dtype == "bigint" else dtype)
        for name, dtype in _RECORD_FIELDS.items()
    )
    rows, batch_bytes = [], 0
    for row in (
        row
        for batch in batches
        for entry in batch.to_pylist()
        for row in _iter_file_rows(fs, root, entry)
    ):
        rows.append(row)
        batch_bytes += _HEADER_BYTES + len(row["payload"] or b"")
        if batch_bytes >= _BYTES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(archive: Workspace) -> DataFrame:
    """Read the records of all files in an archive's manifest. A missing, truncated or corrupt file fails the job.

    Columns: ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, ``payload`` (responses
    only) and ``refers_to`` (the id of the original record, revisits only).
    """
    manifest = (
        archive.read(MANIFEST)
        .select("file", "records")
        .repartition(_task_count(archive), "file")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_FIELDS.items())
    return manifest.mapInArrow(partial(_read_files, _folder_uri(archive)), schema)
