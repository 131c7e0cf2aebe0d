"""Tests that corpus jobs produce the same results after shuffle file loss or a crash and restart."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from finishline.llm import jobs, jobs_sql, warc
from finishline.llm.exact_dedup import StreamingDeduplicator
from finishline.sources.workspace import Workspace
from tests.compare import assert_same_rows, collect_rows, run_sql


@contextmanager
def losing_shuffles(spark) -> Iterator[list[str]]:
    """Simulate losing the only worker once per write, when its first shuffle has output. Yield affected table names."""
    sc = spark.sparkContext._jsc.sc()
    original_write = Workspace.write
    affected_tables = []
    map_output_tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()

    def simulate_worker_loss(name: str, shuffle_id: int, write_finished: Event) -> None:
        while not map_output_tracker.getNumAvailableOutputs(shuffle_id):
            if write_finished.wait(0.005):
                return
        sc.dagScheduler().workerRemoved("worker", host, "made up for the test")
        affected_tables.append(name)

    def write_with_worker_loss(workspace, name, table):
        write_finished = Event()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(
                simulate_worker_loss, name, sc.newShuffleId() + 1, write_finished
            )
            try:
                return original_write(workspace, name, table)
            finally:
                write_finished.set()
                future.result()

    with patch.object(Workspace, "write", write_with_worker_loss):
        yield affected_tables


@pytest.mark.parametrize(
    "name",
    [name for name in vars(jobs_sql) if name.isupper() and not name.startswith("_")],
)
def test_job_matches_reference_sql_after_shuffle_loss(
    spark, sample_dir, workspace, name
):
    with losing_shuffles(spark) as affected_tables:
        result = workspace.write(
            "result", getattr(jobs, name.lower())(spark, sample_dir)
        )
    assert affected_tables
    assert_same_rows(result, run_sql(getattr(jobs_sql, name), sample_dir))


def test_source_mix_is_deterministic_after_shuffle_loss(spark, sample_dir, workspace):
    expected = collect_rows(jobs.source_mix(spark, sample_dir))
    with losing_shuffles(spark) as affected_tables:
        result = workspace.write("result", jobs.source_mix(spark, sample_dir))
    assert affected_tables
    assert_same_rows(result, expected)


def test_warc_output_is_byte_identical_after_retrying_partial_write(
    spark, sample_dir, workspace
):
    original_write_shards = warc._write_shards

    def write_shards_and_fail(folder, layout, batches):
        def truncate_batches_and_fail():
            yield from (batch.slice(0, 5) for batch in batches)
            raise OSError("made up for the test")

        return original_write_shards(folder, layout, truncate_batches_and_fail())

    pages = jobs.read_table(spark, sample_dir, "pages")
    layout = warc.WarcLayout(max_file_bytes=4000)
    crashed, baseline = (
        Workspace.open(spark, workspace.path(name))
        for name in ("crashed", "undisturbed")
    )
    with patch.object(warc, "_write_shards", write_shards_and_fail), pytest.raises(
        Exception, match="made up for the test"
    ):
        warc.write_warc(pages, crashed, layout)
    assert list(Path(crashed.root).glob(".*.open")) and not crashed.has(warc.MANIFEST)

    assert_same_rows(
        warc.write_warc(pages, crashed, layout),
        warc.write_warc(pages, baseline, layout),
    )
    assert_same_rows(
        jobs.audit_archive(warc.read_warc(crashed)),
        run_sql(jobs_sql.WARC_ROUND_TRIP, sample_dir),
    )


def test_micro_batch_retried_after_state_update_counts_rows_exactly_once(
    spark, sample_dir, workspace
):
    failing_fetch = patch.object(
        StreamingDeduplicator, "_fetch", side_effect=OSError("made up for the test")
    )
    with failing_fetch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        jobs.exact_duplicates(spark, sample_dir, workspace.root)
    result = jobs.exact_duplicates(spark, sample_dir, workspace.root)
    assert_same_rows(result, run_sql(jobs_sql.EXACT_DUPLICATES, sample_dir))
