"""Wall-clock conversion across daylight-saving changes, table rules and generation laws."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.time import local_date, local_day_bounds, local_hour, local_time
from rowtide.operators import generate as gen
from rowtide.operators import tables


def test_warsaw_wall_time(spark):
    rows = [(dt.datetime(2025, 5, 11, 20, 9, 9, 80000),), (dt.datetime(2025, 3, 30, 1, 0),),
            (dt.datetime(2025, 10, 26, 0, 30),), (dt.datetime(2025, 10, 26, 1, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(local_time("ts")).collect()]
    assert got == [dt.datetime(2025, 5, 11, 22, 9, 9, 80000), dt.datetime(2025, 3, 30, 3, 0),
                   dt.datetime(2025, 10, 26, 2, 30), dt.datetime(2025, 10, 26, 2, 30)]
    hours = {r[0] for r in df.select(local_hour("ts")).collect()}
    assert dt.datetime(2025, 10, 26, 2, 0) in hours
    assert [r[0] for r in df.select(local_date("ts")).collect()][2] == dt.date(2025, 10, 26)


def test_day_bounds_of_long_day():
    start, end = local_day_bounds(dt.date(2025, 10, 26))
    assert (end - start) == dt.timedelta(hours=25)
    assert start == dt.datetime(2025, 10, 25, 22, 0, tzinfo=dt.timezone.utc)


def test_insert_if_absent_first_wins_and_nulls_never_conflict(spark):
    target = spark.createDataFrame([(1, "a")], "id long, email string")
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (1, 4, None), (1, 5, None)],
                                 "batch_id long, line int, email string")
    got = sorted((r["line"], r["email"]) for r in tables.insert_if_absent(target, rows, "email",
                                                                           ["batch_id", "line"]).collect())
    assert got == [(2, "b"), (4, None), (5, None)]


def test_conform_types_limits(spark):
    text = {"name": T.VarcharType(100), "email": T.VarcharType(100)}
    rows = spark.createDataFrame([("x" * 100, "e"), ("x" * 101, "e"), ("n", "y" * 101), (None, None)],
                                 "name string, email string")
    got = [(r["accepted"], r["reason"]) for r in tables.conform_types(rows, text).collect()]
    assert got == [(True, None), (False, "name_too_long"), (False, "email_too_long"), (True, None)]


def test_numbers_are_rounded_and_must_fit_their_column(spark):
    rows = spark.createDataFrame([(2.5, 1.005), (-2.5, 99999999.99), (3e9, 1.0), (1.0, 1e8), (float("nan"), None), (None, None)],
                                 "n double, price double")
    got = [(r["n"], r["price"], r["reason"]) for r in tables.conform_types(
        rows, {"n": T.IntegerType(), "price": T.DecimalType(10, 2)}).collect()]
    assert got == [(3, Decimal("1.01"), None), (-3, Decimal("99999999.99"), None), (None, Decimal("1.00"), "n_out_of_range"),
                   (1, None, "price_out_of_range"), (None, None, "n_out_of_range"), (None, None, None)]


def test_foreign_key_check_reports_only_missing(spark):
    child = spark.createDataFrame([(1, None), (2, 10), (3, 11), (4, 10)], "id long, ref long")
    parent = spark.createDataFrame([(10,)], "id long")
    assert [r["id"] for r in tables.foreign_key_check(child, "ref", parent, "id").collect()] == [3]


def test_generated_tables_obey_their_laws(spark):
    cust = gen.generate_customers(spark, 500, seed=5)
    assert cust.select("email").distinct().count() == 500
    assert cust.agg(F.min("id"), F.max("id")).first() == (1, 500)
    assert cust.where(F.length("name") > 100).count() == 0
    prod = gen.generate_products(spark, 300, seed=5)
    lo, hi = prod.agg(F.min("price"), F.max("price")).first()
    assert float(lo) >= 0.01 and float(hi) <= 999.99
    orders = gen.generate_orders(spark, 5000, cust, prod, seed=9)
    again = gen.generate_orders(spark, 5000, cust, prod, seed=9)
    assert sorted(orders.collect()) == sorted(again.collect())
    counts = [r["count"] for r in orders.groupBy("customer_id").count().collect()]
    expect = 5000 / 500
    assert max(abs(c - expect) for c in counts) <= 6 * expect ** 0.5 + 2
    assert orders.join(cust, orders.customer_id == cust.id, "left_anti").count() == 0
    assert orders.where((F.col("quantity") < 1) | (F.col("quantity") > 5)).count() == 0
