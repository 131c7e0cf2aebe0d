"""Tests against hand-computed feature values for three learners."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from finishline.functions.clock import to_utc_date, calendar_parts, to_timestamp_ntz
from finishline.operators import activity, asof, early, labels, series, steps
from finishline.operators.activity import BASELINE_FEATURES
from finishline.session import create_small_dataframe
from tests import made_up
from tests.compare import rows_by_key, collect_rows


@pytest.fixture(scope="module")
def log(spark):
    return made_up.interactions(spark, made_up.THREE_LEARNER_INTERACTIONS)


def column(df, col_name, key_col="user_id"):
    return {key: row[col_name] for key, row in rows_by_key(df, key_col).items()}


def test_each_log_uses_its_own_inclusive_cutoff(log):
    features = rows_by_key(activity.baseline_features(log), "user_id")
    assert {
        user: [row[name] for name in BASELINE_FEATURES]
        for user, row in features.items()
    } == {
        1: [2, 2, 1, 1, 1, 4, 3],
        2: [1, 2, 0, 0, 0, 0, 1],
        3: [2, 0, 0, 0, 0, 1, 1],
    }


def test_shared_window_excludes_late_submissions(log):
    assert column(activity.summarize_users(early.early_rows(log)), "correct") == {
        1: 3,
        2: 0,
        3: 0,
    }


def test_label_requires_distinct_step_count_above_threshold(log):
    assert column(labels.label_users(log, threshold=1), "completed") == {
        1: True,
        2: False,
        3: False,
    }
    assert column(
        labels.label_users(log, target_action="discovered"), "solved_steps"
    ) == {1: 2, 2: 1, 3: 2}


def test_steps_with_lower_pass_rate_score_higher(log):
    weights_df = steps.step_weights(log)
    assert column(weights_df, "step_weight", "step_id") == {10: 2 / 3, 11: 1, 12: None}
    matrix_df = steps.score_matrix(log, weights_df, steps.distinct_steps(log))
    assert column(matrix_df, "scores") == {1: [1.5, 0, 0], 2: [0, 0, 0], 3: [0, 0, 0]}
    assert steps.expand_score_columns(matrix_df).columns == [
        "user_id",
        "score_10",
        "score_11",
        "score_12",
    ]


def test_step_statistics_are_computed_as_of_each_user_cutoff(log):
    visits_df = (
        early.early_rows(log)
        .filter("step_id = 10")
        .select("user_id", "step_id", "cutoff")
        .distinct()
    )
    stats_df = asof.with_step_statistics(
        visits_df, asof.step_history(log, ["asof_rows", "asof_users", "asof_last_user"])
    )
    assert column(stats_df, "asof_rows") == {1: 11, 2: 11, 3: 12}
    assert (
        column(stats_df, "asof_users")
        == column(stats_df, "asof_last_user")
        == {1: 2, 2: 2, 3: 3}
    )


def test_series_statistics(log):
    early_df = early.early_rows_per_log(log).filter("user_id = 1")
    channels_df = series.action_channels(early_df).orderBy("timestamp")
    assert [row["correct"] for row in collect_rows(channels_df)] == [
        0,
        0,
        0,
        5,
        5,
        5,
        0,
        0,
        5,
    ]
    statistics = rows_by_key(series.series_statistics(early_df), "channel")["correct"]
    expected = {
        "mean": 2.222222,
        "variance": 6.172840,
        "skewness": 0.271052,
        "kurtosis": -2.571429,
        "autocorrelation__lag_1": 0.2375,
        "c3__lag_1": 17.857143,
    }
    assert {name: statistics[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_missing_user_cutoff_or_negative_window_raises(log):
    with pytest.raises(PySparkException, match="would lose user 2"):
        early.filter_to_cutoff(
            log, early.user_cutoffs(log).filter("user_id != 2")
        ).count()
    with pytest.raises(ValueError, match="negative window"):
        early.early_rows(log, window=-1)


def test_calendar_values_use_utc_and_handle_out_of_range_timestamps(spark):
    timestamps_df = create_small_dataframe(
        spark, [(-1,), (made_up.START_TIMESTAMP,), (10**18 - 1,)], "timestamp bigint"
    )
    calendar_df = timestamps_df.withColumns(
        {
            "date": to_timestamp_ntz("timestamp"),
            "day": to_utc_date("timestamp"),
            **calendar_parts(),
        }
    )
    before_epoch, start, out_of_range = collect_rows(
        calendar_df.orderBy(F.col("timestamp"))
    )
    assert (before_epoch["day"], before_epoch["weekday"]) == (
        datetime.date(1969, 12, 31),
        2,
    )
    assert (start["date"], start["weekday"], start["is_weekend"]) == (
        datetime.datetime(2017, 7, 14, 2, 40),
        4,
        False,
    )
    assert out_of_range["date"] is out_of_range["day"] is None
