"""The decode operator against Apache Avro (Java, via py4j) and brute-force state rebuilds."""

import pytest
from pyspark.sql import functions as F

from rowtide.operators import changelog as cl
from rowtide.operators import state
from rowtide.plans.common import records, registry, topic
from tests.conftest import data_dir


def java_decode(spark, writer_text, reader_text, body):
    """Decode with Java Avro resolution; None when it fails or leaves bytes over."""
    jvm = spark.sparkContext._jvm
    avro = jvm.org.apache.avro
    writer = avro.Schema.Parser().parse(writer_text)
    reader = avro.Schema.Parser().parse(reader_text)
    dec = avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    try:
        rec = avro.generic.GenericDatumReader(writer, reader).read(None, dec)
        if not dec.isEnd():
            return None
    except Exception:
        return None
    return rec


def _java_value(v):
    if v is None or not hasattr(v, "getClass"):
        return v
    name = v.getClass().getName()
    if name.endswith("Utf8"):
        return v.toString()
    if name.endswith("HeapByteBuffer"):
        return bytes(v.array())
    return v


@pytest.mark.parametrize("table", ["orders", "customers"])
def test_decode_matches_java_avro(spark, table):
    root = data_dir("sf0.001")
    reg = registry(spark, root)
    t = topic(table)
    dec = cl.decode_topic(records(spark, root), reg, t, keep_binary=True).collect()
    versions = reg.versions(f"{t}-value")
    fields = [f.name for f in cl.decode_topic(records(spark, root), reg, t).schema["after"].dataType.fields]
    checked = 0
    for r in dec:
        v = r["value"]
        if v is None:
            assert r["status"] == "tombstone"
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True) if len(v) >= 5 else None
        ok = len(v) >= 6 and v[0] == 0 and sid in versions
        # The writer schema decodes; only the row is projected onto the latest layout by name.
        rec = java_decode(spark, versions[sid], versions[sid], bytes(v[5:])) if ok else None
        if rec is None:
            assert r["status"] == "corrupt", (r["offset"], r["reason"])
            continue
        assert r["status"] == "ok"
        assert r["op"] == rec.get("op").toString()
        assert r["lsn"] == rec.get("source").get("lsn")
        assert r["ts_ms"] == rec.get("ts_ms")
        after = rec.get("after")
        if after is None:
            assert r["after"] is None
        else:
            names = {f.name() for f in after.getSchema().getFields()}
            want = [_java_value(after.get(f)) if f in names else None for f in fields]
            assert [r["after"][f] for f in fields] == want
        checked += 1
    assert checked > 100


def test_current_state_matches_brute_force(spark):
    root = data_dir("odd")
    dec = cl.decode_topic(records(spark, root), registry(spark, root), topic("orders"))
    got = {r["id"]: tuple(r) for r in state.current_state(dec).collect()}
    best = {}
    for r in dec.where("status = 'ok'").collect():
        key = r["before_id"] if r["op"] == "d" else r["after_id"]
        rank = (r["lsn"] if r["lsn"] is not None else -2 ** 63, r["offset"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    want = {k: tuple(r["after"]) for k, (_, r) in best.items() if r["op"] != "d"}
    assert got == want


def test_corrupt_and_tombstone_rows_land_as_nulls(spark):
    root = data_dir("sf0.001")
    dec = cl.decode_topic(records(spark, root), registry(spark, root), topic("orders"))
    rows = cl.after_image(dec, keep=("status", "op"))
    counts = {(r["status"], r["op"]): r["count"] for r in rows.groupBy("status", "op").count().collect()}
    assert ("tombstone", None) not in counts
    nulls = rows.where(F.col("id").isNull())
    assert nulls.count() == sum(n for (s, op), n in counts.items() if s == "corrupt" or op == "d")
