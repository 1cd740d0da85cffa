"""Erasing deleted customers and replaying part of the log, over a made-up change log."""

import datetime as dt

from pyspark.sql import functions as F

from rowtide.operators import changelog as cl
from rowtide.operators import state
from rowtide.operators.erasure import erase
from rowtide.operators.lake_table import LakeTable
from rowtide.plans.common import records, registry, topic, topics
from rowtide.session import new_job_dir
from tests.conftest import data_dir


def test_only_files_with_erased_rows_are_rewritten(spark):
    table = LakeTable(spark, f"{new_job_dir(spark, 'test')}/customers")
    for batch in range(4):
        rows = [(batch, f"name{batch}"), (batch + 10, "other"), (None, None)]
        table.append(spark.createDataFrame(rows, "id long, name string").coalesce(1), "a", batch)
    schema, before = table.read().schema, set(table.files())
    gone = spark.createDataFrame([(1,), (1,), (3,), (99,), (None,)], "id long")
    assert erase(table, schema, gone, ["name"]) == 2
    assert len(before & set(table.files())) == 2
    table.drop_replaced_files()
    everything = spark.read.parquet(table.path)  # whatever files are left, by their folder alone
    assert everything.where(F.col("name").isin("name1", "name3")).count() == 0 and everything.count() == 12
    assert erase(table, schema, gone, ["name"]) == 0


def test_positions_are_pushed_down_to_the_scan(spark):
    recs = records(spark, data_dir("sf0.001"))
    t = topic("orders")
    part = cl.changelog_scan(recs, topics(), starting={(t, 0): 10, (t, 1): 0}, ending={(t, 0): 12})
    assert sorted({(r.partition, r.offset) for r in part.where("partition = 0").collect()}) == [(0, 10), (0, 11)]
    assert part.where("partition = 1").count() == recs.where((F.col("topic") == t) & (F.col("partition") == 1)).count()
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = part.select("*")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,10)" in plan[plan.index("PushedFilters"):]
    assert cl.changelog_scan(recs, topics(), starting={}).count() == 0


def test_snapshot_chunks_never_undo_changes(spark):
    events = [(1, 5, 1, "u", (1, "new")), (2, 6, 2, "d", None), (3, 2, 3, "c", (3, "old"))]
    chunks = [(1, (1, "old"), 3), (2, (2, "gone later"), 4), (3, (3, "old"), 3), (4, (4, "unchanged"), 3), (4, (4, "unchanged"), 3)]
    row = "struct<id:long,v:string>"
    found = state.with_snapshot(spark.createDataFrame(events, f"row_key long, lsn long, offset long, op string, after {row}"),
                                spark.createDataFrame(chunks, f"row_key long, after {row}, read_lsn long"))
    assert sorted((r.row_key, r.op, r.after and r.after.v, r.origin) for r in found.collect()) == [
        (1, "u", "new", "log"), (2, "d", None, "log"), (3, "r", "old", "log"), (4, "r", "unchanged", "snapshot")]
