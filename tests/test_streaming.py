"""Streaming ingest: equals batch, resumes without loss or repeats, skips unready topics."""

import pyspark.sql.functions as F

from rowtide.operators import changelog as cl
from rowtide.operators import state
from rowtide.plans import stream_jobs
from rowtide.plans.common import records, registry, topic, topics
from rowtide.session import new_job_dir
from rowtide.streaming import ingest
from tests.conftest import data_dir

ROW_COLS = ["id", "customer_id", "product_id", "quantity", "note"]


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _land_in_parts(spark, recs, folder, parts):
    """Write the records as several files, one arrival per part."""
    split = recs.withColumn("_part", F.pmod(F.xxhash64("offset", "partition"), F.lit(parts)))
    for i in range(parts):
        split.where(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/arrival={i}")


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    root = data_dir("sf0.001")
    reg = registry(spark, root)
    t = topic("orders")
    recs = cl.topic_route(records(spark, root), t)
    job = new_job_dir(spark, "test_resume")
    landing, bucket = f"{job}/landing", f"{job}/bucket"
    _land_in_parts(spark, recs, landing, 1)

    def stream():
        return (spark.readStream.schema(recs.schema).option("recursiveFileLookup", "true")
                .option("maxFilesPerTrigger", "1").parquet(landing))

    ingest.run_topic_ingest(stream(), reg, t, bucket)
    first = spark.read.parquet(ingest.lake_path(bucket, t))
    stamps_before = _multiset(first, ROW_COLS + ["ingestion_ts"])
    more = cl.topic_route(records(spark, data_dir("odd")), t)
    more.write.parquet(f"{landing}/arrival=extra")
    ingest.run_topic_ingest(stream(), reg, t, bucket)
    ingest.run_topic_ingest(stream(), reg, t, bucket)
    final = spark.read.parquet(ingest.lake_path(bucket, t))
    batch = ingest.lake_rows(recs.unionByName(more), reg, t)
    assert _multiset(final, ROW_COLS) == _multiset(batch, ROW_COLS)
    kept = set(_multiset(final, ROW_COLS + ["ingestion_ts"]))
    assert all(r in kept for r in stamps_before)


def test_multi_table_ingest_skips_unready_topic(spark):
    root = data_dir("sf0.001")
    report = {r["topic"]: r for r in stream_jobs.multi_table_ingest(spark, root).collect()}
    assert report["shopdb.public.audit_log"]["status"] == "skipped"
    assert report["shopdb.public.audit_log"]["lake_rows"] == 0
    for t in topics():
        assert report[t]["status"] == "ready"
        expected = records(spark, root).where((F.col("topic") == t) & F.col("value").isNotNull()).count()
        assert report[t]["lake_rows"] == expected
