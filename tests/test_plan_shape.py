"""Physical plans: filters reach the Parquet scan, scans read only used columns, and built-in jobs run
without Python workers."""

import contextlib
import io
import os
import re

import pytest

from tidewater.plans import feed, geometry, pairs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_feed_start_filter_is_pushed_to_the_scan(spark, folder):
    plan = plan_of(feed.feed_line_count(spark, folder))
    assert "PushedFilters: [IsNotNull(modified_at), GreaterThanOrEqual(modified_at" in plan
    # line text is not needed to count lines, so the scan does not read it
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("line:" not in s for s in scan)


def test_nested_filter_prunes_struct_fields(spark, folder):
    plan = plan_of(geometry.segment_far_ends(spark, folder))
    assert "ReadSchema: struct<seg_id:bigint,from:struct<x:double>,to:struct<x:double,y:double>>" in plan


@pytest.mark.parametrize(
    "job",
    [pairs.pair_key_summary, pairs.sequence_report, pairs.key_maps, feed.feed_key_stats, feed.feed_window_counts, feed.rejected_lines],
    ids=lambda j: j.__name__,
)
def test_builtin_jobs_stay_in_the_jvm(spark, folder, job):
    df = job(spark, folder)
    df.collect()
    # after the run, adaptive execution reports its final plan with the code-generated stages
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "codegen id" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, folder):
    plan = plan_of(feed.feed_category_stats(spark, folder))
    assert "HashAggregate" in plan and "partial_" in plan


def test_lines_are_gathered_by_ranges_of_a_file(spark, folder):
    plan = plan_of(feed.feed_relanded_files(spark, folder))
    keys = re.findall(r"Keys \[\d+\]: \[(.*)\]\nFunctions \[\d+\]: \[(?:partial_)?collect_list\(struct\(line_no", plan)
    assert keys and all("part#" in k for k in keys)


def test_removing_repeats_does_not_exchange_the_text(spark, folder):
    plan = plan_of(feed.feed_category_count(spark, folder))
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert exchanged and not any(re.search(r"\bline#", columns) for columns in exchanged)
