"""Staging an intermediate table."""

import os

from pyspark.sql import functions as F

from tensio.operators.staging import released, stage, unstage


def test_stage_reads_back_the_same_rows_and_unstage_removes_them(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "a", None), (2, None, 1.5), (2, None, 1.5), (3, "c", 0.0)],
        "k int, s string, x double")
    staged, path = stage(df, "test", ["k"])
    assert sorted(staged.select("k", "s", "x").collect()) == sorted(df.collect())
    # a filter on the partition column becomes a partition filter of the scan
    plan = staged.where(F.col("k") == 2)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PartitionFilters: []" not in scan and "PartitionFilters: [" in scan
    assert staged.where(F.col("k") == 2).count() == 2
    unstage(staged, path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    assert not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def test_released_block_leaves_no_staged_folder(spark):
    df = spark.range(5)
    kept, kept_path = stage(df, "outer")
    with released(spark):
        inner, inner_path = stage(df, "inner")
        assert inner.count() == 5
    assert not os.path.exists(inner_path.removeprefix("file:"))
    assert kept.count() == 5
    unstage(kept, kept_path)
    assert not os.path.exists(kept_path.removeprefix("file:"))
