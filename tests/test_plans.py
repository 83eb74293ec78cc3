"""Plan shape and properties that must hold for every report."""

from __future__ import annotations

import os
import re

import pytest

from ledgerlens.functions import purchases
from ledgerlens.plans import analytics
from ledgerlens.plans import quality as quality_jobs
from tests.helpers import norm_rows

REPORTS = [name for name in dir(analytics) if not name.startswith("_") and callable(getattr(analytics, name))
           and name not in {"read_table", "DataFrame", "SparkSession"}]
CHECKS = ["null_violations", "key_violations", "orphan_rows", "check_violations", "type_violations"]
# Operators that must never appear: row-at-a-time or Arrow Python evaluation,
# and joins that pair every row with every row.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS + CHECKS)
def test_plans_stay_in_the_jvm_without_cross_joins(spark, sf, name):
    job = getattr(analytics, name, None) or getattr(quality_jobs, name)
    plan = _plan(job(spark, sf))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_calendar_reports_have_equal_totals(spark, sf):
    totals = set()
    for name in ("monthly_sales", "sales_by_weekday", "peak_hours", "sales_by_year_month",
                 "sales_by_day_of_month", "sales_by_season"):
        df = getattr(analytics, name)(spark, sf)
        row = df.agg({"sales": "sum", "revenue": "sum"}).first()
        totals.add((row[0], row[1]))
    assert len(totals) == 1


def test_filters_reach_the_scan(spark, sf):
    plan = _plan(analytics.recent_sales(spark, sf))
    assert "GreaterThanOrEqual(purchased_at" in plan
    assert "ReadSchema: struct<purchase_id:bigint,amount:decimal(10,2),purchased_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("name", ["monthly_sales", "avg_purchase_gap", "peak_hours", "seller_growth",
                                  "top_products_by_region", "customer_lifespan", "bought_together"])
def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf, name):
    base = sorted(map(repr, norm_rows(getattr(analytics, name)(spark, sf).collect())))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        other = sorted(map(repr, norm_rows(getattr(analytics, name)(spark, sf).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert base == other


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _raw_purchases_below(node) -> bool:
    """Whether the purchases relation is reachable from ``node`` without passing an aggregation."""
    name = node.nodeName()
    if name == "Aggregate":
        return False
    if name == "LogicalRelation":
        return "purchase_id" in node.output().toString()
    return any(_raw_purchases_below(c) for c in _children(node))


@pytest.mark.parametrize("name", REPORTS)
def test_purchases_meet_joins_only_after_aggregation(spark, sf, name):
    plan = getattr(analytics, name)(spark, sf)._jdf.queryExecution().optimizedPlan()
    raw_joins = []

    def visit(node):
        if node.nodeName() == "Join" and any(_raw_purchases_below(c) for c in _children(node)):
            raw_joins.append(node.toString()[:200])
        for c in _children(node):
            visit(c)

    visit(plan)
    assert not raw_joins, raw_joins
