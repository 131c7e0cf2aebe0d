"""Tests for streaming exact deduplication."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from finishline.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)


def write_batch(directory, filename, rows):
    directory.mkdir(exist_ok=True)
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": pa.array(ids, pa.int64()), "text": texts, "digest": texts}),
        directory / filename,
    )


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: F.substring(text, 1, 1)],
    ids=["sha256", "colliding"],
)
def test_dedup_decisions_survive_restarts_and_hash_collisions(
    spark, tmp_path, workspace, without_broadcasts, digest
):
    input_dir = tmp_path / "in[box] 1"
    write_batch(
        input_dir,
        "first.parquet",
        [(9, "a b"), (5, "a \t\nb"), (6, "ab"), (7, "ab"), (8, " a b"), (None, "a b")],
    )
    StreamingDeduplicator(str(input_dir), workspace, digest).catch_up()
    write_batch(
        input_dir,
        "second.parquet",
        [(1, "a\rb"), (2, "ab"), (3, None), (4, ""), (10, "a b"), (10, "a b")],
    )
    restarted = StreamingDeduplicator(str(input_dir), workspace, digest)
    query = restarted.start(availableNow=True)
    query.awaitTermination()

    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    expected_groups = {5: [9, None, 1], 6: [7, 2], 8: [], 3: [4], 10: [10]}
    assert collect_sorted_tuples(
        restarted.decisions(), "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(
        (doc_id, keep_id, len(duplicate_ids) + 1, idx == 0)
        for keep_id, duplicate_ids in expected_groups.items()
        for idx, doc_id in enumerate([keep_id, *duplicate_ids])
    )


def test_fetches_hash_matches_from_any_file_and_row_without_shuffling_other_texts(
    spark, tmp_path, workspace, without_broadcasts, stored_plans
):
    row_indices = [0, 7, 8, 32_767, 32_768, 39_999]
    write_batch(
        tmp_path / "inbox",
        "large.parquet",
        [(idx, f"text {idx}") for idx in range(40_000)],
    )
    for file_num in (1, 2, 3):
        write_batch(
            tmp_path / "inbox",
            f"{file_num}.parquet",
            [(file_num * 100_000 + idx, f"text\t{idx}") for idx in row_indices],
        )
    deduplicator = StreamingDeduplicator(
        str(tmp_path / "inbox"), workspace, bitmaps_per_broadcast=2
    ).catch_up()
    assert collect_sorted_tuples(
        deduplicator.decisions().filter("NOT kept"), "doc_id", "keep_id", "group_size"
    ) == sort_rows(
        (file_num * 100_000 + idx, idx, 4)
        for file_num in (1, 2, 3)
        for idx in row_indices
    )
    fetch_plans = [
        plan for plan in stored_plans if "regexp_replace" in plan and "bitmap" in plan
    ]
    assert len(fetch_plans) == 3 and not any(
        "Exchange hashpartitioning" in plan for plan in fetch_plans
    )


def test_keeps_one_full_row_per_group_with_edge_cases_and_skew(spark):
    duplicates = [(1000 + n, "same" + " " * (1 + n % 5) + "text") for n in range(3000)]
    expected_rows = [
        EDGE_CASE_ROWS[idx] for idx in (0, 2, 3, 5, 7, 9, 11, 12, 13, 14)
    ] + duplicates[:1]
    result = drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates))
    assert collect_sorted_tuples(result, "*") == collect_sorted_tuples(
        documents(spark, expected_rows), "*"
    )


def test_empty_input_returns_no_rows(spark, tmp_path, workspace):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
    (tmp_path / "inbox").mkdir()
    assert (
        StreamingDeduplicator(str(tmp_path / "inbox"), workspace)
        .catch_up()
        .decisions()
        .isEmpty()
    )
