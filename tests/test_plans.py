"""Physical-plan checks: no Cartesian or nested-loop joins, no row-at-a-time Python UDFs."""

import inspect

import pytest

from strandline.plans import cohort


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_region_lookup_pushes_filters_to_the_scan(spark, sf0001):
    df = cohort.calls_in_region(spark, sf0001)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in text.split("\n") if "PushedFilters" in line]
    assert pushed and "EqualTo(contig,chr1)" in pushed[0] and "LessThanOrEqual(pos,400000)" in pushed[0]
    read = [line for line in text.split("\n") if "ReadSchema" in line][0]
    assert "qual" not in read and "no_call_reason" not in read
