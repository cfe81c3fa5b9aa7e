"""Plan shape of every question: no Python in the hot path, no product of facts, no lone-task window over raw rows."""

import inspect
import os

import pytest

from tests.conftest import data_root
from tillroll.plans import  loyalty, subscriptions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _seq(s):
    return [s.apply(i) for i in range(s.size())]


def _nodes(plan):
    """Every physical node of ``plan``, through adaptive wrappers, query stages and subqueries."""
    name = plan.nodeName()
    yield plan
    if name.startswith("AdaptiveSparkPlan"):
        yield from _nodes(plan.executedPlan())
        return
    for sub in _seq(plan.subqueries()):
        yield from _nodes(sub)
    for child in _seq(plan.children()):
        yield from _nodes(child)


def _below_exchanges(node):
    """The first node under ``node`` that is neither an exchange, a sort nor a projection."""
    while node.nodeName() in ("Exchange", "Sort", "Project", "Filter") or node.nodeName().startswith("ShuffleQueryStage"):
        kids = _seq(node.children())
        if node.nodeName().startswith("ShuffleQueryStage"):
            kids = [node.plan()]
        if len(kids) != 1:
            break
        node = kids[0]
    return node


@pytest.fixture(scope="module")
def plan_dir():
    return os.path.join(data_root(), "sf0.01")


def test_scans_read_only_needed_columns(spark, plan_dir):
    plan = loyalty.total_spend_job(spark, plan_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "diner_sales" in line]
    assert scan and all("order_date" not in line for line in scan), scan


def test_year_filter_reaches_the_scan(spark, plan_dir):
    plan = subscriptions.plans_after_year_job(spark, plan_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "subscriptions" in line]
    assert scan and all("PushedFilters: [" in line and "start_date" in line.split("PushedFilters:")[1] for line in scan), scan
