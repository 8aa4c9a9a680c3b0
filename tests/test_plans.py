"""Physical plans of the silver jobs stay in the JVM and avoid pairwise joins."""

import pytest

from wardlake.functions import codes as C
from wardlake.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", C.SILVER_TABLES)
def test_silver_plan_shape(spark, sf001, table):
    b = jobs.silver(spark, sf001, store=False)
    text = plan(b.get(table))
    for op in FORBIDDEN:
        assert op not in text, (table, op)


def test_code_filter_reaches_scan(spark, sf001):
    b = jobs.silver(spark, sf001, store=False)
    text = plan(b.get("silver_creatinine"))
    assert "StringContains(code,50912)" in text


def test_rolling_window_is_split_by_time_chunk(spark, sf001):
    b = jobs.silver(spark, sf001, store=False)
    text = plan(b.get("silver_kdigo_labels"))
    assert "__chunk" in text and "Window" in text


@pytest.mark.parametrize("table", C.SILVER_TABLES)
def test_projections_stay_in_generated_code(spark, sf001, table):
    import re

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.silver(spark, sf001, store=False).get(table))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    outside = [
        line for line in text.splitlines()
        if re.search(r"(Project|Filter|HashAggregate) \[", line) and not re.search(r"\*\(\d+\)", line)
    ]
    assert outside == [], outside[:3]
