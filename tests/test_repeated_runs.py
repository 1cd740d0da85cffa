"""Jobs that run again on tables they have written before; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rowtide.functions.time import local_hour, local_time
from rowtide.operators.lake import ingested_on, latest_nonempty_file, write_by_day
from rowtide.operators.tables import holding
from rowtide.plans.lake_jobs import lake_retrieval_preview
from rowtide.plans.table_jobs import create_if_absent, load_signups
from rowtide.session import new_job_dir

SIGNUPS = "batch_id long, line int, name string, email string"


def test_signup_loads_take_late_lines_and_never_reuse_ids(spark):
    job = new_job_dir(spark, "test")
    create_if_absent(spark, f"{job}/customers", spark.createDataFrame([(1, "a", "a@x")], "id long, name string, email string"))
    load = lambda rows: sorted(tuple(r) for r in load_signups(
        spark, f"{job}/customers", spark.createDataFrame(rows, SIGNUPS), f"{job}/rejects").collect())
    first = [(1, 1, "b", "b@x"), (1, 2, "c" * 101, "c@x")]
    assert load(first) == [(2, "b", "b@x")]
    assert load([*first, (1, 3, "d", "d@x"), (2, 1, None, None)]) == [(4, "d", "d@x"), (5, None, None)]
    assert load([*first, (1, 3, "d", "d@x"), (2, 1, None, None)]) == []
    assert sorted(r.id for r in spark.read.parquet(f"{job}/customers").collect()) == [1, 2, 4, 5]
    assert [r.id for r in spark.read.parquet(f"{job}/rejects").collect()] == [3]


def test_a_load_that_broke_off_is_finished_by_the_next(spark):
    job = new_job_dir(spark, "test")
    start = spark.createDataFrame([(1, "a", "a@x")], "id long, name string, email string")
    start.write.parquet(f"{job}/customers")
    decided = [(2, 1, 1, None, None, None, True, True)]  # written down, but not yet appended
    spark.createDataFrame(decided, "id long, batch_id long, line int, name string, email string, reason string, accepted boolean, "
                                   "inserted boolean").write.parquet(f"{job}/customers_loads")
    load_signups(spark, f"{job}/customers", spark.createDataFrame([(1, 1, None, None)], SIGNUPS), f"{job}/rejects")
    assert sorted(r.id for r in spark.read.parquet(f"{job}/customers").collect()) == [1, 2]


def scanned_rows(df):
    """How many rows the scans of a query have read."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while "FileSourceScan" not in plan.getClass().getName():
        plan = plan.executedPlan() if "Adaptive" in plan.getClass().getName() else plan.child()
    return plan.metrics().get("numOutputRows").get().value()


def test_a_small_load_reads_only_files_that_may_hold_its_emails(spark):
    path = f"{new_job_dir(spark, 'test')}/customers"
    customers = spark.range(8000).select("id", F.lit("n").alias("name"), F.concat(F.md5(F.col("id").cast("string")), F.lit("@x")).alias("email"))
    create_if_absent(spark, path, customers.repartition(8))
    load = customers.where("id in (5, 6)").union(spark.createDataFrame([(1, "n", "new@x"), (2, "n", None)], "id long, name string, email string"))
    found = holding(spark.read.parquet(path), load, "email")
    assert sorted(r.id for r in found.collect()) == [5, 6]
    assert scanned_rows(found) <= 2000
    signups = spark.createDataFrame([(1, 1, "n", "new@x"), (1, 2, "n", customers.where("id = 5").first().email)], SIGNUPS)
    assert [tuple(r) for r in load_signups(spark, path, signups, f"{path}_rejects").collect()] == [(8000, "n", "new@x")]


def test_half_written_table_is_not_taken_as_finished(spark):
    path = f"{new_job_dir(spark, 'test')}/t"
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    with pytest.raises(RuntimeError, match="not written to its end"):
        create_if_absent(spark, path, spark.range(3))


def test_newest_file_with_rows(spark, tmp_path):
    folder = tmp_path / "lake table"
    spark.range(7).coalesce(1).write.parquet(str(folder))
    rows = next(folder.glob("part-*.parquet"))
    schema = spark.range(1).schema
    os.utime(rows, (1_000_000, 1_000_000))
    for i in range(5):
        (folder / f"corrupt {i}.parquet").write_bytes(b"made-up corrupt file")
    assert latest_nonempty_file(spark, str(folder), schema).count() == 7
    preview = lambda table, report: lake_retrieval_preview(spark, str(table), schema, str(tmp_path / report))
    assert [tuple(r) for r in preview(folder, "report").collect()] == [(i + 1, i) for i in range(5)]
    states = [r.state for r in spark.read.json(str(tmp_path / "report")).orderBy("rank").collect()]
    assert states == ["unreadable"] * 5 + ["shown"]
    spark.range(0).write.parquet(str(tmp_path / "empty"))
    assert preview(tmp_path / "empty", "second report").count() == 0
    assert {r.state for r in spark.read.json(str(tmp_path / "second report")).collect()} == {"empty"}


def test_a_day_is_read_from_its_folder_alone(spark, tmp_path):
    hours = spark.range(24 * 6).select("id", F.timestamp_seconds(1_761_264_000 + 3600 * F.col("id")).alias("ingestion_ts"))  # from 2025-10-24
    write_by_day(hours, str(tmp_path / "lake"), "Europe/Warsaw")
    day = dt.date(2025, 10, 26)  # of 25 hours
    expected = sorted(r.id for r in ingested_on(hours, day, "Europe/Warsaw").collect())
    assert len(expected) == 25
    for file in (tmp_path / "lake").glob("*/*.parquet"):
        if f"ingest_date={day}" not in str(file):
            file.write_bytes(b"made-up rest of a file")
    table = spark.read.schema("id long, ingestion_ts timestamp, ingest_date date").parquet(str(tmp_path / "lake"))
    assert sorted(r.id for r in ingested_on(table, day, "Europe/Warsaw").collect()) == expected


def test_wall_time_does_not_depend_on_the_session_zone(spark):
    zone, seen = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for session in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session)
            instant = F.timestamp_micros(F.lit(1_750_000_000_000_000))
            seen.add(tuple(spark.range(1).select(local_time(instant).cast("string"), local_hour(instant).cast("string")).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen == {("2025-06-15 17:06:40", "2025-06-15 17:00:00")}
