"""The main jobs plan without cartesian products, nested-loop joins or Python UDFs."""

import pytest

from staywalk.config import RunConfig
from staywalk.operators import walks
from staywalk.plans import propensity, recommend
from staywalk.sources.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch):
    """The plan of every table that a job stores on its way, by the name it is stored under."""
    found = {}
    for module in (walks, propensity, recommend):
        def store(df, name="stage", real=module.materialize):
            found[name] = _plan(df)
            return real(df, name)

        monkeypatch.setattr(module, "materialize", store)
    return found


def test_scoring_plans_keep_one_row_per_hit(spark, data_root, plans):
    tables = Tables(spark, f"{data_root}/sf0.001")
    run = propensity.PropensityRun(tables, RunConfig(run_date=tables.latest_run_date()))
    plans["scores"] = _plan(run.scores)
    assert not [(name, op) for name, plan in plans.items() for op in FORBIDDEN if op in plan]
    generated = [line for line in plans["page-rows"].splitlines() if "Generate explode" in line]
    assert generated and not [line for line in generated if "Dimensions" in line.split("],")[0].split("explode(")[1].split(")")[0]]
