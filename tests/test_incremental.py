"""Tests that incremental tables match a full recompute, including after batch replays and interrupted writes."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from finishline.errors import DataError
from finishline.incremental.batches import KeyedTable
from finishline.incremental.deliveries import LogFileTable
from finishline.incremental.feature_store import FeatureStore
from finishline.incremental.portions import ChunkedFeatureJob
from finishline.incremental.users import (
    BaselineDatasetTable,
    BaselineFeatureTable,
    FinisherTable,
)
from finishline.operators.activity import labelled_baseline
from finishline.operators.early import LOG_CUTOFFS
from finishline.plans import ingest, stored_features
from finishline.relational.definitions import resolve_features
from finishline.relational.matrix import feature_matrix
from finishline.schema import DAY
from finishline.session import create_small_dataframe
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace
from tests import made_up
from tests.compare import assert_same_rows, rows_by_key, collect_rows


def split_into_batches(df, *key_columns):
    return [
        df.filter(F.pmod(F.xxhash64(*key_columns), F.lit(3)) == index)
        for index in range(3)
    ]


def get_file_mtimes(workspace):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(workspace.root).rglob("*")
        if path.is_file()
    }


@contextmanager
def stop_while_writing(part_of_path):
    """Interrupt a write to a matching path, leaving data without a ``_SUCCESS`` marker, and expect the block to raise."""
    original_write = Workspace.write

    def interrupted_write(workspace, name, *args, **kwargs):
        result = original_write(workspace, name, *args, **kwargs)
        if part_of_path in workspace.path(name):
            Path(workspace.path(name), "_SUCCESS").unlink()
            raise InterruptedError
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Workspace, "write", interrupted_write)
        yield


def test_keyed_table_keeps_latest_rows_across_compactions(spark, workspace):
    table = KeyedTable(workspace, merge_every=2)
    expected = {}
    for index, users in enumerate([(1, 2), (2, 3), (3,), (), (1, 4)]):
        batch = create_small_dataframe(
            spark, [(user, index) for user in users], "user_id int, seen int"
        )
        assert table.apply(f"day-{9 - index}", batch)
        expected |= dict.fromkeys(users, index)
        assert dict(table.read().collect()) == expected
    assert not table.apply(
        "day-9", create_small_dataframe(spark, [(1, 99)], "user_id int, seen int")
    )


@pytest.mark.parametrize("batch_id", ["", "..", "../up", "a/b", "_hidden", "a*"])
def test_rejects_path_unsafe_batch_ids(spark, workspace, batch_id):
    with pytest.raises(ValueError, match="batch id"):
        KeyedTable(workspace).apply(batch_id, spark.range(1))


@pytest.mark.usefixtures("without_broadcasts")
def test_baseline_dataset_handles_late_data_interrupted_write_and_replay(
    spark, awkward_dir, workspace
):
    log = Tables(spark, awkward_dir).interactions()
    batches = split_into_batches(log, "user_id", "timestamp")

    def assert_matches_full_recompute(df):
        assert_same_rows(
            BaselineDatasetTable(workspace).read().drop(*LOG_CUTOFFS),
            labelled_baseline(df),
        )

    BaselineDatasetTable(workspace).apply(2, batches[2])
    with stop_while_writing("/table/"):
        BaselineDatasetTable(workspace).apply(0, batches[0])
    BaselineDatasetTable(workspace).apply(1, batches[1])
    assert_matches_full_recompute(batches[2].union(batches[1]))

    BaselineDatasetTable(workspace).apply(0, batches[0])
    mtimes = get_file_mtimes(workspace)
    assert (
        not BaselineDatasetTable(workspace).apply(1, batches[1])
        and get_file_mtimes(workspace) == mtimes
    )
    assert_matches_full_recompute(log)


def test_late_arriving_row_shifts_window_and_rewrites_only_affected_user(
    spark, workspace
):
    table = BaselineFeatureTable(workspace)
    table.apply(
        0,
        made_up.interactions(
            spark,
            [(1, 1, DAY, "viewed"), (1, 1, 3 * DAY, "passed"), (2, 1, 0, "passed")],
        ),
    )
    table.apply(
        1,
        made_up.interactions(
            spark, [(1, 1, 0, "bookmarked"), (2, 1, 9 * DAY, "passed")]
        ),
    )
    users = rows_by_key(table.read(), "user_id")
    assert (users[1]["viewed"], users[1]["passed"], users[1]["event_cutoff"]) == (
        1,
        0,
        made_up.START_TIMESTAMP + 2 * DAY,
    )
    assert users[2]["passed"] == 1
    versions = workspace.child("table")
    assert rows_by_key(versions.read(versions.tables()[-1]), "user_id").keys() == {1}


def test_batch_after_feature_window_updates_only_label(spark, workspace):
    table = BaselineDatasetTable(workspace, threshold=1)
    for step in (0, 1):
        table.apply(
            step, made_up.interactions(spark, [(1, step, step * 9 * DAY, "correct")])
        )
        assert [
            (row["correct"], row["completed"]) for row in collect_rows(table.read())
        ] == [(1, step == 1)]


def test_late_arriving_correct_submission_moves_completion_time_earlier(
    spark, workspace
):
    table = FinisherTable(workspace, threshold=1)
    completion_offsets = []
    for batch_id, (step, offset) in enumerate([(1, 50), (1, 60), (2, 90), (2, 10)]):
        table.apply(
            batch_id,
            made_up.interactions(
                spark, [(1, step, offset, "correct"), (2, step, offset, "wrong")]
            ),
        )
        completion_offsets.append(
            [
                row["completed_at"] - made_up.START_TIMESTAMP
                for row in collect_rows(table.read())
            ]
        )
    assert completion_offsets == [[], [], [90], [50]]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_redelivered_file_replaces_its_rows_in_any_batch_order(
    spark, awkward_dir, workspace, order
):
    deliveries = Tables(spark, awkward_dir).log_files()
    table = LogFileTable(workspace)
    first_batch, *other_batches = (
        split_into_batches(deliveries, "delivery_id")[index] for index in order
    )
    table.apply("first", first_batch.union(first_batch))
    rows_before = collect_rows(table.read())
    with stop_while_writing("/ledger/"):
        table.apply(0, other_batches[0])
    assert_same_rows(table.read(), rows_before)
    for batch_id, batch in [
        *enumerate(other_batches),
        ("first", first_batch),
        ("first-again", first_batch),
    ]:
        table.apply(batch_id, batch)

    valid_ids = (
        ingest.log_delivery_audit(spark, awkward_dir)
        .filter("status = 'ok'")
        .select("delivery_id")
    )
    sorted_deliveries = (
        deliveries.join(valid_ids, "delivery_id")
        .orderBy("delivered_at", "delivery_id")
        .collect()
    )
    latest_ids = list(
        {row.file_name: row.delivery_id for row in sorted_deliveries}.values()
    )
    full_load = ingest.read_log_files(spark, awkward_dir, workspace.path("once"))
    expected = full_load.filter(F.col("delivery_id").isin(latest_ids))
    assert_same_rows(table.read().drop("file_name"), expected)
    assert_same_rows(table.quarantine(), workspace.read("once/loaded_files/quarantine"))
    assert len(rows_by_key(table.ledger.read(), "delivery_id")) == deliveries.count()


def test_feature_store_upsert_is_idempotent(spark, awkward_dir, workspace):
    first_result = collect_rows(
        stored_features.upsert_feature_store(spark, awkward_dir, workspace.root)
    )
    assert_same_rows(
        stored_features.upsert_feature_store(spark, awkward_dir, workspace.root),
        first_result,
    )


def test_duplicate_keys_are_quarantined_without_updating_stored_row(spark, workspace):
    store = FeatureStore(workspace)
    store.apply(
        "spring",
        create_small_dataframe(
            spark, [(1, 1.0), (2, 2.0)], "user_id bigint, old double"
        ),
    )
    store.apply(
        "autumn",
        create_small_dataframe(
            spark, [(7.0, 1), (7.0, 1), (8.0, 2)], "new double, user_id bigint"
        ),
    )
    assert_same_rows(
        store.read(),
        [
            {"user_id": 1, "old": 1.0, "new": None},
            {"user_id": 2, "old": None, "new": 8.0},
        ],
    )
    assert collect_rows(store.quarantine.read()) == [{"user_id": 1, "new": 7.0}] * 2


def test_column_type_mismatch_is_rejected_without_modifying_store(spark, workspace):
    store = FeatureStore(workspace)
    store.apply(
        "spring",
        create_small_dataframe(spark, [(1, 1.0)], "user_id bigint, level double"),
    )
    with pytest.raises(DataError, match="level"):
        store.apply(
            "autumn",
            create_small_dataframe(
                spark, [(2, "high")], "user_id bigint, level string"
            ),
        )
    assert collect_rows(store.read()) == [{"user_id": 1, "level": 1.0}]


def test_restarted_feature_job_recomputes_only_incomplete_chunk(
    spark, awkward_dir, workspace
):
    log = Tables(spark, awkward_dir).interactions()
    course = Tables(spark, awkward_dir).course()
    features = resolve_features(
        ["count__rows__text", "mean__asof_rows", "std__gap_by_user"]
    )
    with stop_while_writing("portion-2"):
        ChunkedFeatureJob(workspace, features, portions=3).run(log, course)

    job = ChunkedFeatureJob(workspace, features, portions=3)
    mtimes = get_file_mtimes(workspace)
    with pytest.raises(RuntimeError, match="not finished"):
        job.result()
    assert (
        job.run(log, course) == [2]
        and mtimes.items() <= get_file_mtimes(workspace).items()
    )
    mtimes = get_file_mtimes(workspace)
    assert job.run(log, course) == [] and get_file_mtimes(workspace) == mtimes
    assert_same_rows(job.result().drop("run_no"), feature_matrix(log, course, features))
    assert ChunkedFeatureJob(workspace, features, portions=2).pending() == [0, 1]


def test_input_file_count_stays_bounded_as_batches_accumulate(spark, workspace):
    table = KeyedTable(workspace, merge_every=4, buckets=4)
    file_counts = []
    lookup_keys = create_small_dataframe(spark, [(0,)], "user_id bigint")
    for batch_id in range(40):
        table.apply(
            batch_id,
            create_small_dataframe(
                spark,
                [(0, batch_id), (batch_id + 1, batch_id)],
                "user_id bigint, seen int",
            ),
        )
        file_counts.append(len(table.read(lookup_keys).inputFiles()))
    assert (
        max(file_counts[20:])
        <= max(file_counts[:20])
        <= 4
        < len(table.read().inputFiles())
    )
    assert dict(KeyedTable(workspace).read().collect()) == {0: 39} | {
        batch_id + 1: batch_id for batch_id in range(40)
    }
    assert KeyedTable(workspace, buckets=7).read(lookup_keys).collect() == [(0, 39)]
