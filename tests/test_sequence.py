"""Block-wise scans and distributed numbering against plain windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators.sequence import consecutive_numbers, previous_value, running_max_before
from rowtide.session import materialize


def _rows(spark):
    # Small made-up sequence with gaps, repeated groups and out-of-order values.
    data = [("a", o, (o * 37) % 11) for o in range(0, 60) if o % 7 != 3] + [("b", o, 100 - o) for o in (5, 9, 10)]
    return spark.createDataFrame(data, "g string, o long, v long")


def test_running_max_before_matches_window(spark):
    df = _rows(spark)
    got = running_max_before(df, ["g"], "o", "v", "m", block=8)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_previous_value_matches_lag(spark):
    df = _rows(spark)
    got = previous_value(df, ["g"], "o", "o", "p", block=8)
    want = df.withColumn("p", F.lag("o").over(Window.partitionBy("g").orderBy("o")))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_consecutive_numbers_have_no_gaps(spark):
    df = _rows(spark).unionByName(_rows(spark))
    got = consecutive_numbers(df, ["o"], "n", group=["g"], start=1,
                              materialize=lambda d: materialize(d, spark, "test_numbers"))
    for g in ("a", "b"):
        rows = sorted((r["o"], r["n"]) for r in got.where(F.col("g") == g).collect())
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))
        assert [o for o, _ in rows] == sorted(o for o, _ in rows)


def test_previous_and_next_in_order_across_blocks(spark):
    from rowtide.operators.sequence import next_in_order, previous_in_order
    # Made-up events: one hot key spanning many blocks, ties on lsn broken by offset, null values.
    data = [("hot", l, o, None if o % 5 == 0 else o * 3) for o, l in enumerate(range(0, 400, 3))]
    data += [("hot", 30, 1000, 7), ("cold", 5, 1, 1), ("cold", 5, 0, 2)]
    df = spark.createDataFrame(data, "k string, lsn long, off long, v long")
    w = Window.partitionBy("k").orderBy("lsn", "off")
    prev = previous_in_order(df, ["k"], ["lsn", "off"], F.struct("v"), "p", partitions=16)
    want = df.withColumn("p", F.lag(F.struct("v")).over(w))
    assert sorted(prev.collect(), key=repr) == sorted(want.select(*prev.columns).collect(), key=repr)
    nxt = next_in_order(df, ["k"], ["lsn", "off"], F.struct("v"), "n", partitions=16)
    want = df.withColumn("n", F.lead(F.struct("v")).over(w))
    assert sorted(nxt.collect(), key=repr) == sorted(want.select(*nxt.columns).collect(), key=repr)


def test_as_of_lookup_same_for_any_number_of_blocks(spark):
    from rowtide.operators.state import as_of_lookup
    # Made-up dimension events (a hot key with many versions, a delete) and facts referencing them.
    dims = [(1, l, l, "u", f"v{l}") for l in range(0, 200, 7)] + [(1, 100, 500, "d", None), (2, 50, 1, "c", "x")]
    dims = spark.createDataFrame(dims, "row_key long, lsn long, offset long, op string, val string")
    facts = spark.createDataFrame([(i, i * 3, 1 if i % 4 else 2) for i in range(60)] + [(99, 10, None)],
                                  "id long, lsn long, ref long")
    small = as_of_lookup(facts, "ref", "lsn", dims, F.col("val"), "val", partitions=12)
    big = as_of_lookup(facts, "ref", "lsn", dims, F.col("val"), "val", partitions=1)
    assert sorted(small.collect(), key=repr) == sorted(big.collect(), key=repr)
    got = {r["id"]: r["val"] for r in big.collect()}
    assert got[0] is None and got[1] == "v0" and got[33] == "v98" and got[99] is None
    assert got[34] is None and got[35] == "v105"  # the delete at lsn 100, then a newer version
    assert got[20] == "x"  # key 2 changed at lsn 50


def test_a_hot_key_spans_many_blocks(spark):
    """Widely spaced positions of one key still lie in a few blocks of many rows each."""
    from rowtide.operators.sequence import range_blocks
    df = spark.range(4000).select(F.lit(7).alias("k"), (F.col("id") * 10**9).alias("lsn"))
    sizes = [r["count"] for r in range_blocks(df, ["k", "lsn"], partitions=8).groupBy("_block").count().collect()]
    assert 4 <= len(sizes) <= 8 and max(sizes) < 2000
