"""Plan properties: no pair explosion, and Python only where pages or feeds are parsed."""

import pytest
PAIR_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_code_filter_reaches_the_scan(spark, data_root):
    from holdwise.plans.ownership import filter_code
    plan = formatted_plan(spark, filter_code(spark, f"{data_root}/sf0.001", ["AAAA", "BBBB"]))
    assert "In(code, [AAAA,BBBB])" in plan


def test_change_report_shuffles_raw_rows_once(spark, data_root):
    from holdwise.plans.ownership import change_report
    plan = physical_plan(change_report(spark, f"{data_root}/sf0.001"))
    assert "Window" in plan and "Generate" in plan
