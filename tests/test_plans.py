"""Plan checks: no Python in the cleaning plan, pruned scans, bounded windows."""

from __future__ import annotations

import os

from tablecare.plans import cleaning_jobs, profile_jobs, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_runs_in_the_jvm(spark, data_dir):
    df = cleaning_jobs.enrich_order_rows(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = profile_jobs.late_arriving_rows(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_pos:bigint,loaded_at:timestamp_ntz,order_date:string>" in text


def test_master_data_join_pushes_filter(spark, data_dir):
    from tablecare.plans import master_data
    df = master_data.unknown_customer_ids(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id)]" in text


def test_stable_cleaning_repeats_no_pass(spark, data_dir):
    """The result is read from the last stored pass, not computed again from the order rows."""
    files = cleaning_jobs.clean_until_stable(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and not any("order_rows" in f for f in files)


def test_no_single_partition_window_over_rows(spark, data_dir):
    """Every exchange to one partition in the pipeline gathers an aggregate (the table of
    bucket sizes), never the order rows themselves."""
    df = cleaning_jobs.enrich_order_rows(spark, os.path.join(data_dir, "sf0.001"))
    lines = df._jdf.queryExecution().executedPlan().treeString().splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathered
    for i in gathered:
        child = lines[i + 1]
        assert "Aggregate" in child, child
