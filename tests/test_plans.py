"""Physical plan shape: no cross products, Python only where text needs it, no global windows over rows."""

from __future__ import annotations

import re

import pytest

from tubelake import jobs

# Jobs whose work has no Spark built-in and runs as Arrow-batched pandas UDFs.
PYTHON_JOBS = {"comment_display_to_plain", "copied_comments", "top_comment_terms", "comment_hashtags", "approx_top_commented_videos"}
SKIP = {"restore_warehouse"}


def _job_names():
    import inspect

    return sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and n not in SKIP and not n.startswith("stream_"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", _job_names())
def test_plan_shape(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_JOBS:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan
    assert not global_windows(plan)


def global_windows(plan: str) -> list[str]:
    """Windows without partition columns, except above a top-k limit or over
    the per-partition and per-load count tables."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        # Without partition columns the window spec starts with a sort key.
        if re.search(r"windowspecdefinition\([^,()]*(ASC|DESC)", line):
            below = "\n".join(lines[i + 1:i + 4])
            if not ("TakeOrderedAndProject" in below or "_pid" in line or "_start" in line):
                found.append(line)
    return found


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy(F.col("id").desc())))
    assert global_windows(plan_text(df))


@pytest.mark.parametrize("name", ["late_rows_report", "stopped_load_gaps", "new_videos_per_load",
                                  "resume_stopped_harvest"])
def test_per_load_tables_are_broadcast_even_without_automatic_broadcasts(spark, data_dir, name):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert not re.search(r"SortMergeJoin \[load_id#\d+L?\], \[load_id", plan)
    assert "BroadcastHashJoin" in plan
