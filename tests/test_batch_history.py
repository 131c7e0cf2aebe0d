"""Tests that a batch is combined with its users' stored history in a single join."""

import re

import pytest

from finishline.incremental.users import BaselineFeatureTable
from tests import made_up
from tests.test_skew import get_physical_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_changes_include_only_batch_users_without_sorting_history(spark, workspace):
    table = BaselineFeatureTable(workspace)
    table.apply(
        0,
        made_up.interactions(spark, [(user, 10, 50, "viewed") for user in range(100)]),
    )
    changes = table.changes(1, made_up.interactions(spark, [(7, 10, 0, "viewed")]))
    assert not re.search(r"Sort \[user_id", get_physical_plan(changes))
    assert [(row.user_id, row.viewed) for row in changes.collect()] == [(7, 2)]
