"""Tests for relational features: generation, numerical precision, and data leakage."""

import math

import pytest
from pyspark.sql import functions as F
from finishline.plans import steps
from finishline.relational.definitions import (
    RELATIONAL_FEATURES,
    Condition,
    Feature,
    all_features,
    resolve_features,
)
from finishline.relational.matrix import feature_matrix
from finishline.schema import COURSE_SCHEMA, DAY
from finishline.session import create_small_dataframe
from finishline.sources.tables import Tables
from tests import brute_force, made_up
from tests.compare import assert_same_rows, rows_by_key, collect_rows


def matches_expected(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def test_moments_are_numerically_stable_for_repeated_large_close_values(spark):
    values = {1: 1e9 + 0.25, 2: 1e9 + 0.5, 3: 1e9 + 1.5}
    rows = [
        (4, 0, 1),
        (1, 2 * DAY - 3, 400_001),
        (2, 2 * DAY - 2, 2),
        (1, 2 * DAY - 1, 1),
        (3, 2 * DAY, 1),
    ]
    log_df = create_small_dataframe(
        spark, rows, "step_id bigint, timestamp bigint, copies int"
    ).selectExpr(
        "'event' AS log",
        "1L AS user_id",
        "step_id",
        "timestamp",
        "explode(array_repeat('viewed', copies)) AS action",
    )
    course_df = create_small_dataframe(
        spark, [(step,) for step in values], COURSE_SCHEMA
    ).withColumn(
        "step_viewed_by",
        F.element_at(F.lit(list(values.values())), F.col("step_id").cast("int")),
    )
    features = [
        Feature(aggregate, "step_viewed_by")
        for aggregate in ("std", "skew", "trend", "median")
    ]
    early_rows = [
        row
        for step, ts, n in rows
        for row in [{"timestamp": ts, "step_viewed_by": values.get(step)}] * n
    ]
    expected = {
        feature.name: brute_force.feature_value(feature, early_rows)
        for feature in features
    }
    (actual,) = collect_rows(
        feature_matrix(log_df, course_df, features).drop("user_id")
    )
    assert actual == pytest.approx(expected, rel=1e-10)


def test_trend_is_zero_for_equal_timestamps_across_partitions(spark):
    rows = [(user, 1, 0, "viewed") for user in range(1, 300)]
    rows += [
        (user, step, 577 * user, "correct")
        for user in range(1, 300)
        for step in (*range(3 + user % 50), 0)
    ]
    trends_df = feature_matrix(
        made_up.interactions(spark, rows),
        None,
        resolve_features(["trend__gap_by_user__correct"]),
    )
    assert {trend for _, trend in trends_df.collect()} == {0.0}


def test_rows_after_cutoff_do_not_leak_into_features(spark):
    names = [
        "count__rows",
        "mean__asof_rows",
        "max__asof_users",
        "mode__asof_mode_user",
        "sum__gap_by_step",
    ]
    future_rows = [
        (user, 10, 2 * DAY + 1, "viewed") for user in (1, 2, 9) for _ in range(20)
    ]
    before_df, after_df = (
        feature_matrix(
            made_up.interactions(spark, rows), None, resolve_features(names)
        ).filter("user_id = 1")
        for rows in (
            made_up.THREE_LEARNER_INTERACTIONS,
            made_up.THREE_LEARNER_INTERACTIONS + future_rows,
        )
    )
    assert_same_rows(after_df, before_df)


def test_models_use_278_relational_features():
    assert len(resolve_features(RELATIONAL_FEATURES)) == 278


def test_condition_slugs_are_unique_valid_identifiers():
    names = ["text", "Text", "correct", "", "a b", "a_b", "a__b", "видео"]
    slugs = [Condition("block", name).slug for name in names] + [
        Condition("action", "correct").slug
    ]
    assert len(set(slugs)) == len(slugs)
    assert all(
        slug.isidentifier() and slug == slug.lower() and "__" not in slug
        for slug in slugs
    )


def test_normalization_stores_each_attribute_in_one_table(
    spark, awkward_dir, workspace
):
    steps.normalize_entities(spark, awkward_dir, workspace.root)
    entities = workspace.child("entities")
    tables = {name: entities.read(name) for name in entities.tables()}
    assert tables.keys() == {"users", "interactions", "steps", "lessons", "sections"}
    for attribute, expected_table in {
        "step_worth": "steps",
        "lesson_title": "lessons",
        "section_position": "sections",
    }.items():
        assert [name for name, df in tables.items() if attribute in df.columns] == [
            expected_table
        ]
    assert (
        len(rows_by_key(tables["interactions"], "interaction_id"))
        == Tables(spark, awkward_dir).interactions().count()
    )
