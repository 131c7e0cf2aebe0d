"""Tests that candidates for a step's most frequent user are found without shuffling the visit summaries."""

import random
import re

from finishline.operators import asof
from tests import made_up
from tests.test_skew import get_physical_plan


def test_modal_user_is_computed_without_shuffling_visit_summaries(spark, workspace):
    rng, plans = random.Random(3), []
    rows = [
        (user, 10, user * 5 + rng.randrange(20), "viewed")
        for user in range(60)
        for _ in range(rng.randint(1, 9))
    ]

    def capture_plan_and_stage(df):
        plans.append(get_physical_plan(df))
        return workspace.stage(df)

    def get_modal_user(cutoff_offset):
        users = [user for user, _, offset, _ in rows if offset <= cutoff_offset]
        return min(users, key=lambda user: (-users.count(user), user), default=None)

    log = made_up.interactions(spark, rows)
    history = asof.step_history(
        log,
        ["asof_mode_user"],
        capture_plan_and_stage,
        workspace.stage(asof.summarize_step_visits(log)),
    )
    visits = spark.range(330).selectExpr(
        "10L AS step_id", f"id + {made_up.START_TIMESTAMP} AS cutoff"
    )
    asof_stats = sorted(asof.with_step_statistics(visits, history).collect())
    assert [row.asof_mode_user for row in asof_stats] == list(
        map(get_modal_user, range(330))
    )
    assert not any(
        "Exchange hashpartitioning" in plan and re.search(r"user_id#\d+", plan)
        for plan in plans
    )
