"""Tests for file ingestion, exports, and the workspace. All CSV data in this module is synthetic."""

import csv
import datetime
import gzip
import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.csv
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from finishline import schema
from finishline.errors import DataError
from finishline.operators.course import clean_course
from finishline.plans import activity, ingest, reports, series, steps, stored_features
from finishline.session import create_small_dataframe
from finishline.sources import course_text, log_text
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace, scratch_space, shared_folder
from tests import brute_force, made_up
from tests.compare import assert_same_rows, rows_by_key, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_zipped_logs_match_reference_parser(spark, folder):
    expected = brute_force.archive_rows(brute_force.read(folder, "log_archives"))
    assert_same_rows(ingest.read_zipped_logs(spark, folder), expected)


def test_archive_audit_covers_all_deliveries_and_loaded_lines(spark, folder):
    deliveries = brute_force.read(folder, "log_archives")
    audit = rows_by_key(
        ingest.archive_delivery_audit(spark, folder), "delivery_id", "member"
    )
    loaded_keys = [
        (row["delivery_id"], row["member"])
        for row in brute_force.archive_rows(deliveries)
    ]
    assert {delivery_id for delivery_id, _ in audit} == {
        row["delivery_id"] for row in deliveries
    }
    assert Counter({key: row["good_lines"] for key, row in audit.items()}) == Counter(
        loaded_keys
    )


def test_course_files_match_reference_parser(spark, folder):
    expected = brute_force.parse_course_rows(brute_force.read(folder, "course_files"))
    assert_same_rows(ingest.read_course_files(spark, folder), expected)


def test_every_input_line_is_loaded_or_quarantined(spark, awkward_dir, workspace):
    loaded_df = ingest.read_log_files(spark, awkward_dir, workspace.root)
    output_workspace = workspace.child("loaded_files")
    quarantine = rows_by_key(
        output_workspace.read("quarantine"), "delivery_id", "line_no"
    )
    num_lines = sum(
        bool(line)
        for text in made_up.LOG_TEXTS
        for line in re.split("\r?\n", text or "")[1:]
    )
    assert (
        loaded_df.count() + sum(line_no > 1 for _, line_no in quarantine) == num_lines
    )
    problems = {row["line"]: row["problem"] for row in quarantine.values()}
    assert (
        problems.items()
        >= {
            '1,2,3,"open': "open_quote",
            "1,2,3": "field_count",
            "-1,2,3,a": "bad_number",
        }.items()
    )
    assert ("action", "string") in output_workspace.read("events").dtypes
    assert ("submission_status", "string") in output_workspace.read(
        "submissions"
    ).dtypes


def test_invalid_archives_and_members_are_quarantined(spark, awkward_dir, workspace):
    ingest.read_zipped_logs(spark, awkward_dir, workspace.root)
    quarantine = rows_by_key(
        workspace.read("loaded_archives/quarantine").filter("line_no = 1"),
        "delivery_id",
        "member",
    )
    expected = {
        (100, None): "no_content",
        (95, None): "damaged",
        (94, None): "damaged",
        (93, None): "no_members",
    }
    expected |= {
        (98, "notes.txt"): "not_csv",
        (97, "latin.csv"): "not_utf8",
        (98, "logs/part_5.csv"): "bad_header",
    }
    assert {key: quarantine[key]["problem"] for key in expected} == expected


@pytest.mark.parametrize("zipped", [False, True])
def test_multi_block_file_preserves_lines_and_line_numbers(spark, zipped):
    num_rows = 120_000
    text = "\r\n".join(
        [
            made_up.LOG_HEADER,
            *(f"1,2,{line_no},просмотр" for line_no in range(2, num_rows + 2)),
        ]
    )
    if zipped:
        rows = made_up.make_deliveries([made_up.make_zip_archive({"big.csv": text})])
        lines_df = log_text.parse_archives(
            create_small_dataframe(spark, rows, schema.LOG_ARCHIVE_SCHEMA)
        )
    else:
        lines_df = log_text.parse_files(
            create_small_dataframe(
                spark, made_up.make_deliveries([text]), schema.LOG_FILE_SCHEMA
            )
        )
    is_intact = F.expr(
        "line_no = timestamp AND action = 'просмотр' AND problem IS NULL"
    )
    assert tuple(lines_df.agg(F.count("*"), F.count_if(is_intact)).first()) == (
        num_rows + 1,
        num_rows,
    )


def test_rejected_and_duplicate_course_records_are_reported(
    spark, awkward_dir, workspace
):
    ingest.read_course_files(spark, awkward_dir, workspace.root)
    problems = sorted(
        row["problem"]
        for row in collect_rows(workspace.read("loaded_courses/quarantine"))
    )
    assert problems == ["bad_step_id", "bad_step_id", "field_count", "field_count"]
    duplicates = collect_rows(workspace.read("loaded_courses/repeated_steps"))
    assert duplicates == [{"file_name": "ragged", "step_id": 1, "records": 2}]


def test_unclosed_quote_invalidates_only_its_course_record(spark):
    files_df = create_small_dataframe(
        spark,
        [("a", 'step_id,lesson_title\n1,"open\n2,fine\n')],
        schema.COURSE_FILE_SCHEMA,
    )
    records_df = course_text.parse_course_files(files_df).select("step_id", "problem")
    assert set(map(tuple, records_df.collect())) == {(None, "open_quote"), (2, None)}


def test_headers_mapping_to_same_course_column_raise(spark):
    files_df = create_small_dataframe(
        spark,
        [("a", "step_id,step_block.name,step_block_name")],
        schema.COURSE_FILE_SCHEMA,
    )
    with pytest.raises(DataError, match="step_block_name"):
        course_text.parse_course_files(files_df)


def test_plain_and_zipped_csv_inputs_match_parquet(spark, awkward_dir, tmp_path):
    tables = made_up.generate_edge_case_tables()
    pyarrow.csv.write_csv(
        tables["step_events"].select([3, 2, 0, 1]), tmp_path / "step_events.csv"
    )
    pyarrow.csv.write_csv(tables["step_submissions"], tmp_path / "export")
    (tmp_path / "step_submissions.zip").write_bytes(
        made_up.make_zip_archive({"a.csv": (tmp_path / "export").read_bytes()})
    )
    (tmp_path / "course_steps.csv").write_bytes(
        made_up.format_course_export(tables["course_steps"]).encode()
    )

    assert_same_rows(
        activity.baseline_dataset(spark, str(tmp_path)),
        activity.baseline_dataset(spark, awkward_dir),
    )
    course_df = clean_course(Tables(spark, awkward_dir).course()).replace("", None)
    assert_same_rows(Tables(spark, str(tmp_path)).course(), course_df)


MALFORMED_LOG = f"{made_up.LOG_HEADER}\n1,2,3,viewed\n1,n/a,3,viewed\n"


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("step_events.csv", MALFORMED_LOG.encode(), "unreadable user_id 'n/a'"),
        (
            "step_events.zip",
            made_up.make_zip_archive({"a.csv": MALFORMED_LOG}),
            "bad_number in .* member a.csv, line 3",
        ),
        (
            "step_events.zip",
            made_up.make_zip_archive({"a.csv": MALFORMED_LOG})[:-9],
            "damaged in",
        ),
    ],
    ids=["plain", "zipped", "damaged"],
)
def test_malformed_trusted_log_raises(spark, tmp_path, name, content, message):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(PySparkException, match=message):
        Tables(spark, str(tmp_path)).log("event").collect()


def test_exported_matrix_is_gzipped_csv_with_key_first(spark, awkward_dir, workspace):
    columns = stored_features.export_feature_matrix(
        spark, awkward_dir, workspace.root
    ).columns
    assert columns == ["user_id", *sorted(columns[1:])]
    (part_file,) = Path(workspace.path("feature_matrix.csv")).glob("part-*.csv.gz")
    with gzip.open(part_file, "rt", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == columns and {len(record) for record in records} == {len(columns)}


def test_random_quoting_matches_reference_parser(spark):
    rng = random.Random(0)
    alphabet = '"", \\\x85\u2028a1🎓'
    actions = (
        "".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(5_000)
    )
    text = made_up.LOG_HEADER + "".join(
        rng.choice(["\n", "\r\n"]) + f"1,2,3,{action}" for action in actions
    )
    lines_df = log_text.parse_files(
        create_small_dataframe(
            spark, made_up.make_deliveries([text]), schema.LOG_FILE_SCHEMA
        )
    )
    assert_same_rows(
        log_text.valid_rows(lines_df).drop("delivery_id"),
        brute_force.parse_log_rows(text),
    )


def test_reports_are_idempotent_and_sorted_by_user_with_headers(
    spark, awkward_dir, workspace
):
    first_run_rows = collect_rows(
        reports.write_prediction_reports(spark, awkward_dir, workspace.root)
    )
    rerun_df = reports.write_prediction_reports(spark, awkward_dir, workspace.root)
    assert_same_rows(rerun_df, first_run_rows)
    for path in rerun_df.schema["report_name"].metadata["paths"]:
        parts = [
            part.read_text().splitlines() for part in sorted(Path(path).glob("part-*"))
        ]
        users = [int(line.split(",")[0]) for part in parts for line in part[1:]]
        assert {part[0] for part in parts} == {"user_id,is_gone"} and users == sorted(
            set(users)
        )


@pytest.mark.parametrize(
    "job", [activity.build_interaction_table, series.series_feature_job]
)
def test_rerun_overwrites_stored_table(spark, sample_dir, awkward_dir, workspace, job):
    job(spark, sample_dir, workspace.root)
    assert_same_rows(job(spark, awkward_dir, workspace.root), job(spark, awkward_dir))


def test_step_weights_without_success_marker_are_recomputed(
    spark, awkward_dir, workspace
):
    workspace.write(
        "step_weights",
        create_small_dataframe(
            spark, [(1, 99.0)], "step_id bigint, step_weight double"
        ),
    )
    Path(workspace.path("step_weights/_SUCCESS")).unlink()
    assert_same_rows(
        steps.stored_step_weights(spark, awkward_dir, workspace.root),
        steps.stored_step_weights(spark, awkward_dir),
    )


def test_users_without_events_are_reported(spark, awkward_dir, workspace, caplog):
    activity.baseline_dataset(spark, awkward_dir, workspace.root)
    logs = (
        brute_force.read(awkward_dir, f"step_{log_type}s") for log_type in schema.LOGS
    )
    event_users, submission_users = ({row["user_id"] for row in rows} for rows in logs)
    assert (
        rows_by_key(workspace.read("users_without_events"), "user_id").keys()
        == submission_users - event_users
        != set()
    )
    assert "submissions but no events" in caplog.text


def test_workspace_rejects_directory_with_unrelated_files(spark, awkward_dir, tmp_path):
    (tmp_path / "interactions").write_text("precious")
    with pytest.raises(FileExistsError, match="neither empty nor a workspace"):
        activity.build_interaction_table(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "interactions").read_text() == "precious"


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_data(spark):
    persistent_workspace = Workspace.open(spark)
    persistent_workspace.write("result", spark.range(3))
    with scratch_space(spark) as scratch:
        scratch.write("step", spark.range(3))
        assert scratch.root.startswith(shared_folder(spark)) and scratch.has("step")
    assert persistent_workspace.has("result") and not scratch.has("step")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
