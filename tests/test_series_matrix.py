"""Tests that windowed time series are shuffled only before they are widened into a feature matrix."""

import re

from finishline.datasets import FeatureMatrices
from finishline.operators import series
from finishline.schema import SCORING
from finishline.sources.tables import Tables
from finishline.sources.workspace import Workspace
from tests.compare import assert_same_rows
from tests.test_skew import get_physical_plan


def test_store_series_does_not_shuffle_counts_or_statistics(
    spark, awkward_dir, workspace, monkeypatch
):
    monkeypatch.setattr(Workspace, "write", lambda self, name, df: df)
    tables = Tables(spark, awkward_dir)
    matrix_df = FeatureMatrices(tables, workspace).store_series(SCORING)
    plan_after_stack, _ = re.split(r"Generate stack\(", get_physical_plan(matrix_df))
    assert "Exchange" not in plan_after_stack
    assert_same_rows(
        matrix_df,
        series.pivot_series_statistics(
            series.series_statistics(tables.interactions(SCORING))
        ),
    )
