"""Tests that run the corpus jobs on the sample tables."""

import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from finishline.cli import main
from finishline.llm import jobs, jobs_sql
from tests.compare import assert_same_rows, rows_by_key, collect_rows, run_sql


@pytest.mark.parametrize(
    "name",
    [name for name in vars(jobs_sql) if name.isupper() and not name.startswith("_")],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    job = getattr(jobs, name.lower())
    assert_same_rows(
        job(spark, sample_dir), run_sql(getattr(jobs_sql, name), sample_dir)
    )


def test_predicts_quality_for_held_out_documents(spark, larger_dir):
    scores = rows_by_key(jobs.quality_scores(spark, larger_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores.values()
    )
    labels = collect_rows(pq.read_table(f"{larger_dir}/labels.parquet"))
    held_out_rows = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    for label in (0, 1):
        correct = [
            scores[row["doc_id"]]["predicted"] == label
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_predicts_language_for_held_out_documents(spark, larger_dir):
    predictions = rows_by_key(jobs.language_predictions(spark, larger_dir), "doc_id")
    docs = collect_rows(pq.read_table(f"{larger_dir}/documents.parquet"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(docs) and sum(correct) >= 0.98 * len(correct) > 0


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.benchmark_contamination,
        jobs.exact_duplicates,
        jobs.chat_transcripts,
        jobs.url_verdicts,
    ],
    ids=lambda job: job.__name__,
)
def test_native_job_avoids_python_udfs_and_cross_joins(
    spark, sample_dir, workspace, stored_plans, job
):
    workspace.write("result", job(spark, sample_dir))
    forbidden_operators = (
        r"EvalPython|InArrow|InPandas|CartesianProduct|BroadcastNestedLoopJoin"
    )
    assert len(stored_plans) > 1 and not re.findall(
        forbidden_operators, "".join(stored_plans)
    )


def test_job_accepts_cli_options(spark, tmp_path):
    docs = pa.table({"doc_id": [1, 2], "text": ["a b c d", "x b c d y"]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    options = [
        "--words",
        "3",
        "--minimiser-words",
        "2",
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["repeated_passages", str(tmp_path), *options], [jobs]) == 0
    assert {
        row["doc_id"]: row["n_removed"]
        for row in collect_rows(pq.read_table(tmp_path / "out"))
    } == {1: 0, 2: 3}
