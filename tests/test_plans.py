"""Plan checks over every job: no Python evaluation (all work stays in the JVM's generated code) and
no cartesian or nested-loop joins, whose cost grows with the product of their inputs."""

from __future__ import annotations

import inspect
import os

import pytest

from corpuskit import jobs

FORBIDDEN = ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

# jobs taking only (spark, root); the user-model translation runs the caller's own Python by design
NAMES = sorted(n for n, f in vars(jobs).items()
               if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
               and list(inspect.signature(f).parameters) == ["spark", "root"])


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_without_product_joins(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("name", ["running_perplexity", "checkpoint_rollup", "rising_metric_stop", "plateau_report",
                                  "patience_stop"])
def test_metric_filters_reach_the_log_scan(spark, data_dir, name):
    # jobs that need a few metrics filter the log by metric before reducing it, inside the scan
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "metric" in line.split("PushedFilters")[1]]
    assert pushed, f"{name}: no metric filter pushed into the scan"
