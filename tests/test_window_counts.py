"""Tests that counts are exploded per window over a number of partitions that scales with the log size."""

import re

from finishline.operators import skew
from finishline.plans.activity import multi_window_features
from tests.test_skew import get_physical_plan


def test_counts_are_repartitioned_by_user_before_explode(
    spark, awkward_dir, monkeypatch
):
    num_partitions = []
    for max_bytes in (2_000, 200):
        monkeypatch.setattr(skew, "MAX_PARTITION_INPUT_BYTES", max_bytes)
        plan_after_explode, plan_before_explode = get_physical_plan(
            multi_window_features(spark, awkward_dir)
        ).split("Generate explode")
        assert "Exchange" not in plan_after_explode
        num_partitions.append(
            int(
                re.search(
                    r"hashpartitioning\(user_id#\d+L, (\d+)\), REPARTITION_BY_NUM",
                    plan_before_explode,
                )[1]
            )
        )
    assert num_partitions[1] >= 10 * num_partitions[0]
