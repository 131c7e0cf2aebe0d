"""Test jobs on a small synthetic dataset against manually calculated results."""

import datetime

import pytest
from pyspark.sql import functions as F

from finishline import schema
from finishline.operators import matrices
from finishline.plans import activity, ingest, reports, steps
from finishline.relational import profiles
from finishline.relational.definitions import Feature, FeatureOptions, resolve_features
from finishline.relational.matrix import feature_matrix
from finishline.schema import DAY, HOUR
from finishline.session import create_small_dataframe
from finishline.sources import course_text
from tests import made_up
from tests.compare import rows_by_key, collect_rows
from tests.made_up import START_TIMESTAMP, THREE_LEARNER_INTERACTIONS, make_arrow_table


def logs(prefix, events, submissions):
    return {
        f"{prefix}_{log_type}s": make_arrow_table(
            [(*row[:2], START_TIMESTAMP + row[2], row[3]) for row in rows],
            schema.LOG_SCHEMA[log_type],
        )
        for log_type, rows in zip(schema.LOGS, (events, submissions))
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write input tables for the three sample learners and a fourth who completes the course with no events."""
    submissions = [
        row
        for row in THREE_LEARNER_INTERACTIONS
        if row[3] in schema.SUBMISSION_STATUSES
    ]
    events = [row for row in THREE_LEARNER_INTERACTIONS if row not in submissions]
    start_time = datetime.datetime(1970, 1, 1) + datetime.timedelta(
        seconds=START_TIMESTAMP
    )
    request_offsets = [(0, 1, 120), (1, 1, 119.5), (2, 77, 0)]
    requests = [
        (request_id, user_id, start_time + datetime.timedelta(seconds=offset))
        for request_id, user_id, offset in request_offsets
    ]
    scoring_events = [
        (3, 10, 0, "viewed"),
        (9, 10, 0, "Viewed"),
        (9, 10, 2 * DAY + 1, "viewed"),
    ]
    scores = [
        (1, 0.9, 1),
        (2, 0.5, 1),
        (3, 0.1, 1),
        (4, 0.6, 1),
        (4, 0.5, 2),
        (4, 0.7, 2),
        (1, None, 2),
        (77, 0.9, 2),
    ]
    archive = made_up.make_zip_archive(
        {"a.csv": f"{made_up.LOG_HEADER}\n1,2,3,viewed\n1,2\nx,2,3,viewed\n"}
    )
    deliveries = [
        (1, "logs.zip", start_time, archive),
        (2, "logs.zip", start_time, archive[:-30]),
    ]
    tables = {
        **logs(
            "step",
            events,
            submissions + [(4, 100 + n, n, "correct") for n in range(41)],
        ),
        **logs("scoring", scoring_events, [(3, 10, 5, "passed")]),
        "course_steps": made_up.generate_edge_case_tables()["course_steps"],
        "cutoff_requests": make_arrow_table(requests, schema.CUTOFF_REQUEST_SCHEMA),
        "outside_scores": make_arrow_table(scores, schema.SCORE_SCHEMA),
        "log_archives": make_arrow_table(deliveries, schema.LOG_ARCHIVE_SCHEMA),
        "stored_features_train": make_arrow_table([(1,), (1,), (2,)], "user_id bigint"),
        "stored_features_scoring": make_arrow_table([(2,), (9,)], "user_id bigint"),
    }
    return made_up.write_tables(tmp_path_factory.mktemp("worked"), tables)


WORKED_EXAMPLES = [
    (
        activity.multi_window_features,
        "user_id IN (1, 3) AND window_days IN (1, 2, 7)",
        "user_id window_days viewed correct",
        {
            (1, 1, 1, 3),
            (1, 2, 2, 3),
            (1, 7, 2, 4),
            (3, 1, 0, 0),
            (3, 2, 0, 0),
            (3, 7, 0, 1),
        },
    ),
    (
        activity.features_at_requested_cutoffs,
        "true",
        "request_id visible_rows solved_steps time_since_last",
        {(0, 6, 1, 0), (1, 4, 0, 29.5), (2, 0, 0, None)},
    ),
    (
        steps.step_traffic_gaps,
        "step_id = 10 AND user_id > 1",
        "user_id gap_seconds previous_user_id",
        {(2, 820, 1), (2, 0, 2), (3, 199_000, 2), (3, 300_000, 3), (3, 0, 3)},
    ),
    (
        steps.step_scores_asof,
        "true",
        "user_id step_id step_weight score",
        {(1, 10, 0.5, 2)},
    ),
    (
        activity.label_balance_sweep,
        "threshold >= 40",
        "target_action threshold positives negatives",
        {
            ("correct", 40, 1, 3),
            ("correct", 50, 0, 4),
            ("passed", 40, 0, 4),
            ("passed", 50, 0, 4),
        },
    ),
    (
        activity.cohort_overlap,
        "true",
        "*",
        {(3, 4, 2, START_TIMESTAMP + 200_000, START_TIMESTAMP)},
    ),
    (
        activity.integrity_checks,
        "NOT ok",
        "check_name violations",
        {
            ("users_without_events", 1),
            ("users_in_both_cohorts", 1),
            ("users_without_features", 2),
            ("unknown_actions", 2),
            ("repeated_feature_keys", 2),
            ("unlisted_steps", 42),
            ("scoring_rows_past_window", 1),
        },
    ),
    (
        reports.report_confusion_counts,
        "true",
        "submit_num tp fp fn tn",
        {(1, 1, 1, 0, 2), (2, 1, 0, 1, 0)},
    ),
    (
        reports.report_coverage_check,
        "true",
        "*",
        {(1, 4, 0, 0, 0, 0, True), (2, 4, 2, 1, 1, 1, False)},
    ),
    (
        ingest.archive_delivery_audit,
        "true",
        "delivery_id status good_lines bad_lines superseded",
        {(1, "ok", 1, 2, True), (2, "damaged", 0, 0, False)},
    ),
]


@pytest.mark.parametrize(
    "job, condition, columns, expected",
    WORKED_EXAMPLES,
    ids=[case[0].__name__ for case in WORKED_EXAMPLES],
)
def test_job_returns_expected_rows(spark, folder, job, condition, columns, expected):
    assert (
        set(
            map(
                tuple,
                job(spark, folder).filter(condition).select(*columns.split()).collect(),
            )
        )
        == expected
    )


def test_feature_options(spark):
    rows = [
        (user_id, 10, time, "viewed")
        for user_id, time in [(1, 0), (1, 10), (1, 10), (2, 4), (2, 2 * DAY)]
    ]
    features = resolve_features(
        ["std__gap_by_user", "trend__time_since", "sum__gap_by_step", "max__asof_rows"]
    )

    def get_first_user_features(options):
        matrix_df = feature_matrix(
            made_up.interactions(spark, rows), None, features, options=options
        )
        return matrix_df.filter("user_id = 1").first()[1:]

    assert get_first_user_features(FeatureOptions()) == pytest.approx(
        (50**0.5, -DAY, 10, 5)
    )
    custom_options = FeatureOptions(
        population_std=True,
        trend_seconds=HOUR,
        step_gaps_of_all_users=True,
        cutoff_period=6 * HOUR,
    )
    assert get_first_user_features(custom_options) == pytest.approx((5, -HOUR, 6, 4))


def test_conditions_support_high_cardinality_block_names(spark, folder):
    template_df = spark.read.parquet(f"{folder}/course_steps.parquet").limit(1)
    course_df = template_df.withColumn(
        "step_id", F.explode(F.expr("sequence(1L, 12000L)"))
    )
    course_df = course_df.withColumn("step_block_name", F.expr("'kind ' || step_id"))
    interactions_df = made_up.interactions(spark, THREE_LEARNER_INTERACTIONS)
    coverage = rows_by_key(
        profiles.condition_coverage(interactions_df, course_df), "condition"
    )
    assert len(coverage) == 12_007
    assert coverage["block=kind 10"] == {
        "condition": "block=kind 10",
        "early_rows": 12,
        "users": 3,
    }
    counts = rows_by_key(
        profiles.features_by_condition(
            interactions_df, course_df, {"n": Feature("count", "rows")}
        ),
        "user_id",
        "condition",
    )
    assert len(counts) == 3 * 12_007 and [
        counts[user_id, "block=kind 11"]["n"] for user_id in (1, 2, 3)
    ] == [2, 0, 0]


def test_java_literals_are_not_parsed_as_numbers(spark):
    csv_text = "step_id,step_viewed_by,step_worth\n1,3d,0d\n2,12f,0\n3,0x1p3,-.0e5\n4,1.5e1,2\n"
    parsed_df = course_text.parse_course_files(
        create_small_dataframe(
            spark, [("made up", csv_text)], schema.COURSE_FILE_SCHEMA
        )
    )
    actual = sorted(
        parsed_df.select("step_id", "step_viewed_by", "step_worth").collect()
    )
    assert actual == [
        (1, None, True),
        (2, None, False),
        (3, None, False),
        (4, 15.0, True),
    ]


def test_matrix_operators_preserve_dotted_column_names(spark):
    rows = [(1, 2.0, True), (2, made_up.NAN, None)]
    matrix_df = create_small_dataframe(
        spark, rows, "user_id bigint, `MEAN(e.x)` double, `a.b` boolean"
    )
    arranged_df = matrices.arrange_columns(
        matrices.select_features(matrix_df, ["a.b", "MEAN(e.x)"])
    )
    imputed_df = matrices.to_numeric_matrix(matrices.fill_with_means(arranged_df))
    assert collect_rows(imputed_df)[1] == {"user_id": 2, "MEAN(e.x)": 2.0, "a.b": -1}
