"""Tests that only hot-key users are split into blocks and that gaps are independent of the hot-key threshold."""

import pytest
from pyspark.sql import functions as F

from finishline.operators.gaps import GAPS, with_user_gaps
from finishline.sources.tables import Tables
from tests import made_up
from tests.compare import assert_same_rows
from tests.test_skew import get_physical_plan


def test_user_gaps_shuffle_once_without_hot_keys(spark, sample_dir):
    gaps_df = with_user_gaps(Tables(spark, sample_dir).interactions())
    gaps_df.collect()
    assert (
        get_physical_plan(gaps_df)
        .partition("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning")
        == 1
    )


def test_user_gaps_are_independent_of_hot_key_threshold(spark, awkward_dir):
    log_df = Tables(spark, awkward_dir).interactions()
    median_row_count = int(
        log_df.groupBy("user_id").count().agg(F.median("count")).first()[0]
    )
    expected = with_user_gaps(log_df).toArrow()
    for hot_key_rows in (0, median_row_count):
        assert_same_rows(with_user_gaps(log_df, hot_key_rows=hot_key_rows), expected)


@pytest.mark.parametrize("hot_key_rows", [0, 100])
def test_only_one_duplicate_row_gets_both_gaps(spark, hot_key_rows):
    rows = [
        (1, 10, 0, "viewed"),
        (1, 11, 4_000, "viewed"),
        *[(1, 10, 9_000, "viewed")] * 3,
        (1, 10, 9_000, "passed"),
    ]
    gaps_df = with_user_gaps(
        made_up.interactions(spark, rows), hot_key_rows=hot_key_rows
    )
    assert set(
        map(tuple, gaps_df.groupBy(*GAPS, "further_copy").count().collect())
    ) == {
        (None, None, False, 1),
        (4_000, None, False, 1),
        (5_000, 9_000, False, 1),
        (0, 0, True, 2),
        (0, 0, False, 1),
    }
