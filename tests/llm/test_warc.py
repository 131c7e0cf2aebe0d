"""Tests for writing and reading WARC archives, using synthetic pages."""

import gzip
import hashlib
from pathlib import Path

import pytest

from finishline.llm.jobs import audit_archive
from finishline.llm.runs import session_settings
from finishline.llm.warc import WarcLayout, read_warc, write_warc
from finishline.sources.workspace import Workspace
from tests.llm.made_up import (
    LONG_TEXT,
    sort_rows,
    generate_prose,
    collect_sorted_tuples,
    with_clashing_columns,
)


def pages(spark, rows):
    return with_clashing_columns(spark, rows, "page_id bigint, url string, html string")


def read_warc_files(archive: Workspace) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive.root).glob("*warc*"))
    }


def test_files_are_sorted_size_limited_and_independent_of_partitioning(
    spark, tmp_path, without_broadcasts
):
    rows = [
        (
            n,
            f"http://h.test/{n % 7}" if n % 2 else "http://hot.test/",
            generate_prose(n * (n % 3), 200),
        )
        for n in range(300)
    ]
    layout = WarcLayout(max_file_bytes=10_000)
    first = Workspace.open(spark, tmp_path / "one folder")
    second = Workspace.open(spark, tmp_path / "100%")
    manifest = write_warc(pages(spark, rows), first, layout).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_warc(pages(spark, rows[::-1]).repartition(5), second, layout)

    files = read_warc_files(first)
    assert files == read_warc_files(second)
    assert {entry.file: entry.sha256 for entry in manifest} == {
        n: hashlib.sha256(b).hexdigest() for n, b in files.items()
    }
    assert (
        1 < len({entry.shard for entry in manifest}) < len(files)
        and max(map(len, files.values())) <= 10_000
    )
    lines = b"".join(map(gzip.decompress, files.values())).decode().split("\r\n")
    urls, ids = (
        [line.split()[1] for line in lines if line.startswith(prefix)]
        for prefix in ("WARC-Target", "WARC-Page")
    )
    assert list(zip(urls, map(int, ids))) == sorted(
        (url, page_id) for page_id, url, _ in rows
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), first, layout)


def test_edge_case_pages_round_trip(spark, workspace):
    boundary_html = "é" * 50
    warc_like_html = "WARC/1.1\r\nContent-Length: 1\r\n\r\n" * 5
    cases = [
        ((1, None, None), None),
        ((2, "", ""), None),
        ((3, "http://a.test/x y\r\nWARC-Type: evil", warc_like_html), None),
        ((4, "http://z.test/", LONG_TEXT), None),
        ((5, "http://a.test/" + "é" * 500, LONG_TEXT), 4),
        ((None, "http://a.test/", LONG_TEXT), 4),
        ((None, None, generate_prose(1, 50)), None),
        ((-6, "http://b.test/", boundary_html), None),
        ((-6, "http://b.test/", boundary_html), -6),
        ((-6, "http://c.test/", boundary_html), -6),
        ((7, "http://b.test/", "x" * 99), None),
        ((8, "http://b.test/", "x" * 99), None),
    ]
    write_warc(pages(spark, [page for page, _ in cases]), workspace)
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for (page_id, _, html), original_id in cases
    ]
    assert collect_sorted_tuples(audit_archive(read_warc(workspace)), "*") == sort_rows(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, payload, original_id in payloads
    )
    records = read_warc(workspace).collect()
    assert len({record.record_id for record in records}) == len(cases)
    assert {"about:blank", "http://a.test/x%20y%0D%0AWARC-Type:%20evil"} <= {
        record.url for record in records
    }


def test_read_uses_only_manifest_files_and_fails_on_truncation(spark, workspace):
    with pytest.raises(FileNotFoundError):
        read_warc(workspace)
    (entry,) = write_warc(
        pages(spark, [(1, "http://a.test/", generate_prose(1, 99))]), workspace
    ).collect()
    warc_path = Path(workspace.path(entry.file))
    # Simulate an orphan file from a failed task, then truncate the file listed in the manifest.
    Path(workspace.path("pages-999999-00000.warc.gz")).write_bytes(
        warc_path.read_bytes()[:50]
    )
    assert read_warc(workspace).count() == 1
    warc_path.write_bytes(warc_path.read_bytes()[:-30])
    with pytest.raises(Exception, match="ended before"):
        read_warc(workspace).count()


def test_empty_input_writes_no_warc_files(spark, workspace):
    assert write_warc(pages(spark, []), workspace).isEmpty()
    assert (
        not read_warc_files(workspace) and audit_archive(read_warc(workspace)).isEmpty()
    )
