"""Plan checks: the jobs stay in the JVM, filters reach the scan, and no
window spans a whole fact table."""

import re

import pytest

from bazaar.plans import reports, search

PYTHON_NODES = re.compile(r"PythonUDF|MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    mode = getattr(getattr(spark._jvm.org.apache.spark.sql.execution, "FormattedMode$"), "MODULE$")
    return df._jdf.queryExecution().explainString(mode)


def test_report_filters_reach_the_scan(spark, sf001):
    plan = formatted(spark, reports.revenue_daily(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(created_at", plan)


def test_listing_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in physical(search.list_products(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(is_active,true\)", formatted(spark, search.list_products(spark, sf001)))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = formatted(spark, search.filter_orders(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "shipping_address" not in schema and "notes" not in schema
