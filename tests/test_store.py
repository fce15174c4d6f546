"""Versioned tables, write-audit-publish and insert-only merges."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import bronze_frame
from tickvault.operators import audit as A
from tickvault.plans.jobs import replace_bronze
from tickvault.sources.store import AuditFailed, TableStore, progress

T1 = dt.datetime(2026, 3, 1, 12, 0)
T2 = dt.datetime(2026, 3, 2, 12, 0)


def _data_dirs(table):
    """The folders of the table's rows, unpublished ones included."""
    return sorted(d for d in os.listdir(table.store.root) if d.startswith(table.name))


def test_append_and_replace(spark, work_dir):
    table = TableStore(spark, work_dir).table("bars")
    assert not table.exists()
    first = bronze_frame(spark, [("AAA", "2026-03-02", 10.0, T1)])
    table.replace(first)
    old = table.read()
    table.append(bronze_frame(spark, [("BBB", "2026-03-02", 11.0, T1)]), progress("s", 3))
    assert table.read().count() == 2 and table.applied("s", 3) and not table.applied("s", 4)
    both = table.read()
    table.replace(first)
    assert table.read().count() == 1 and both.count() == 2 and old.columns == table.read().columns
    assert table.applied("s", 3) and not table.applied("t", 0)
    assert TableStore(spark, work_dir).table("bars").read().count() == 1


def test_linked_data_is_never_changed(spark, work_dir):
    path = os.path.join(work_dir, "it's given.parquet")
    bronze_frame(spark, [("AAA", "2026-03-02", 10.0, T1)]).write.parquet(path)
    table = TableStore(spark, os.path.join(work_dir, "tables")).table("bars")
    table.link([path])
    assert table.read().count() == 1
    table.append(bronze_frame(spark, [("BBB", "2026-03-02", 11.0, T1)]))
    assert table.read().count() == 2 and spark.read.parquet(path).count() == 1


def test_overwriting_partitions_leaves_the_others(spark, work_dir):
    table = TableStore(spark, work_dir).table("bars")
    table.replace(spark.createDataFrame([(1,), (2,)], "v int"), partition_by={"last": "v % 10"})
    table.overwrite_partitions(spark.createDataFrame([(12,), (3,)], "v int"))
    assert table.read().columns == ["v"] and sorted(r["v"] for r in table.read().collect()) == [1, 3, 12]


def _silver_like(spark, closes):
    rows = [("AAA", f"2026-03-0{i + 2}", c, T1) for i, c in enumerate(closes)]
    return bronze_frame(spark, rows).withColumn("date", F.to_date("date"))


def test_publish_on_pass(spark, work_dir):
    table = TableStore(spark, work_dir).table("silver")
    report = table.write_audit_publish(_silver_like(spark, [10.0, 11.0]),
                                       lambda staged: A.audit_silver(staged, ["AAA"]))
    assert all(r["passed"] for r in report) and len(report) == 6
    assert table.read().count() == 2
    assert len(_data_dirs(table)) == 1


def test_failed_audit_keeps_live_and_removes_staging(spark, work_dir):
    table = TableStore(spark, work_dir).table("silver")
    table.write_audit_publish(_silver_like(spark, [10.0, 11.0]), lambda s: A.audit_silver(s, ["AAA"]))
    before = sorted(r["close"] for r in table.read().collect())
    with pytest.raises(AuditFailed) as failure:
        table.write_audit_publish(_silver_like(spark, [0.005, 12.0]), lambda s: A.audit_silver(s, ["AAA"]))
    assert [r["name"] for r in failure.value.report if not r["passed"]] == ["range_close"]
    assert sorted(r["close"] for r in table.read().collect()) == before
    assert len(_data_dirs(table)) == 1


def test_audit_error_removes_staging(spark, work_dir):
    table = TableStore(spark, work_dir).table("silver")

    def broken(_staged):
        raise ValueError("audit could not run")

    with pytest.raises(ValueError):
        table.write_audit_publish(_silver_like(spark, [10.0]), broken)
    assert not table.exists() and _data_dirs(table) == []


def test_added_rows_lie_beside_linked_data(spark, work_dir):
    path = os.path.join(work_dir, "given.parquet")
    bronze_frame(spark, [("AAA", "2026-03-02", 10.0, T1)]).write.parquet(path)
    table = TableStore(spark, os.path.join(work_dir, "tables")).table("bars")
    table.link([path])
    for day in ("2026-03-03", "2026-03-04"):
        table.append(bronze_frame(spark, [("AAA", day, 11.0, T1)]))
    assert sum("given.parquet" in file for file in table.read().inputFiles()) == len(spark.read.parquet(path).inputFiles())
    assert sorted(r["date"] for r in table.rows().collect()) == ["2026-03-02", "2026-03-03", "2026-03-04"]


def test_windows_over_a_symbol_find_its_bucket(spark, work_dir):
    table = TableStore(spark, work_dir).table("gold")
    table.replace(_silver_like(spark, [10.0, 11.0]), buckets=2)
    counted = table.read().withColumn("n", F.count("*").over(Window.partitionBy("symbol")))
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert table.buckets() == 2 and [r["n"] for r in counted.collect()] == [2, 2]
