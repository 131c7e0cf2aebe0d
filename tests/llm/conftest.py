"""Fixtures for inspecting the query plans of the corpus operators."""

import pytest

from finishline.sources.workspace import Workspace


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to a workspace during the test."""
    plans, original_write = [], Workspace.write

    def capture_plan_and_write(workspace, name, table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return original_write(workspace, name, table)

    monkeypatch.setattr(Workspace, "write", capture_plan_and_write)
    return plans
