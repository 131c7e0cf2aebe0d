"""Tests for exact AUC on edge-case scores and for the documented error bounds of approximate metrics."""

import math
import random
from itertools import product

import pytest

from finishline.operators import metrics
from finishline.operators.activity import baseline_features
from finishline.operators.steps import approximate_funnel
from finishline.plans import activity, reports, steps
from finishline.schema import ACTIONS, HOUR
from finishline.session import create_small_dataframe
from finishline.sources.tables import Tables
from tests.compare import assert_same_rows, rows_by_key, pairwise_auc, collect_rows

SCORE_GENERATORS = {
    "spread": lambda rng: rng.random(),
    "tied": lambda rng: rng.choice([0.0, -0.0, 0.5, 1.0]),
    "adjacent doubles": lambda rng: 0.5 + rng.randrange(-40, 40) * 2**-53,
    "narrow": lambda rng: 0.9 + rng.random() * 1e-9,
    "every magnitude": lambda rng: rng.choice([-1, 1]) * 10.0 ** rng.uniform(-323, 308),
    "extremes": lambda rng: rng.choice(
        [-math.inf, -5e-324, 0.0, 5e-324, 1.7e308, math.inf]
    ),
}


@pytest.fixture(scope="module")
def scored(spark):
    rng, rows = random.Random(3), []
    for kind, generate_score in SCORE_GENERATORS.items():
        scores = sorted(generate_score(rng) for _ in range(700))
        rows += [
            (kind, score, rng.random() < 0.1 + rank / 1_000)
            for rank, score in enumerate(scores)
        ]
    rows += [
        ("one class", 0.3, True),
        ("three", 0.1, False),
        ("three", 0.2, True),
        ("three", 0.3, False),
    ]
    invalid_rows = [
        ("spread", None, True),
        ("spread", math.nan, False),
        ("spread", 0.5, None),
        ("void", None, True),
    ]
    schema = "kind string, is_gone double, completed boolean"
    valid_rows = collect_rows(create_small_dataframe(spark, rows, schema))
    kinds = {kind for kind, _, _ in rows + invalid_rows}
    expected = {
        kind: pairwise_auc([row for row in valid_rows if row["kind"] == kind])
        for kind in kinds
    }
    return create_small_dataframe(spark, rows + invalid_rows, schema), expected


def test_exact_auc_matches_pairwise_auc(scored):
    df, expected = scored
    assert {
        row.kind: row.auc for row in metrics.roc_auc(df, ["kind"]).collect()
    } == pytest.approx(expected, abs=1e-12)


def test_approximate_auc_is_within_error_bound_across_distributions(scored):
    df, expected = scored
    estimates = {
        row.kind: row.auc for row in metrics.approximate_roc_auc(df, ["kind"]).collect()
    }
    assert estimates == pytest.approx(expected, abs=0.0022)


def test_approximate_auc_is_within_error_bound_after_sketch_compression(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS report", "id % 5 = 0 AS completed", "hash(id) / 5e9 + 0.5 AS noise"
    )
    df = df.selectExpr("*", "noise * if(completed, 1, 0.8) AS is_gone")
    exact, estimate = (
        auc(df, ["report"]).first()
        for auc in (metrics.roc_auc, metrics.approximate_roc_auc)
    )
    assert (estimate.positives, estimate.negatives) == (60_000, 240_000)
    assert estimate.auc == pytest.approx(exact.auc, abs=0.0022)


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approximate_report_aucs_are_within_error_bound(spark, folder):
    exact = rows_by_key(
        reports.report_roc_auc(spark, folder).drop("place"), "submit_num"
    )
    estimates = rows_by_key(reports.approx_report_auc(spark, folder), "submit_num")
    assert estimates == {
        submit_num: pytest.approx(row, abs=0.0022) for submit_num, row in exact.items()
    }


def test_approximate_funnel_is_within_error_bound(spark, folder):
    exact, estimates = (
        rows_by_key(job(spark, folder), "step_id")
        for job in (steps.step_funnel, steps.approx_step_funnel)
    )
    assert estimates.keys() == exact.keys()
    assert (
        sum(row["interactions"] for row in estimates.values())
        == Tables(spark, folder).interactions().count()
    )
    for step, action in product(exact, ACTIONS):
        expected = exact[step][action]
        assert estimates[step][action] == (
            None if expected is None else pytest.approx(expected, rel=0.05, abs=2)
        )


def test_duplicate_rows_do_not_change_funnel_estimates(spark, larger_dir):
    log = Tables(spark, larger_dir).interactions()
    expected, actual = (
        approximate_funnel(df).drop("interactions")
        for df in (log, log.union(log).repartition(5))
    )
    assert_same_rows(actual, expected)


def test_feature_quantiles_are_within_rank_error_bound(spark, folder):
    cohorts = {
        name: collect_rows(baseline_features(log))
        for name, log in Tables(spark, folder).cohorts().items()
    }
    quantiles = rows_by_key(
        activity.approx_feature_quantiles(spark, folder), "cohort", "feature", "percent"
    )
    assert len(quantiles) == 7 * 6 * sum(map(bool, cohorts.values()))
    for (cohort, feature, percent), row in quantiles.items():
        values = [user[feature] for user in cohorts[cohort]]
        assert row["users"] == len(values) and row["value"] in values
        lower_rank = sum(value < row["value"] for value in values)
        upper_rank = sum(value <= row["value"] for value in values)
        assert lower_rank - 1 <= len(values) * percent / 100 <= upper_rank + 1


def test_approximate_step_stats_count_only_rows_before_cutoff_period(
    spark, awkward_dir
):
    log = collect_rows(Tables(spark, awkward_dir).interactions())
    estimates = rows_by_key(
        steps.approx_step_stats_asof(spark, awkward_dir), "user_id", "step_id", "cutoff"
    )
    assert (
        estimates.keys()
        == rows_by_key(
            steps.step_stats_asof(spark, awkward_dir), "user_id", "step_id", "cutoff"
        ).keys()
    )
    for (_, step, cutoff), row in estimates.items():
        period_start = cutoff - cutoff % (6 * HOUR)
        users = [
            log_row["user_id"]
            for log_row in log
            if log_row["step_id"] == step and log_row["timestamp"] < period_start
        ]
        assert (row["asof_rows"], row["asof_users"]) == (len(users), len(set(users)))
