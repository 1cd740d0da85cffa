"""Lake tables that grow columns and have files replaced; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.lake_table import LakeTable
from rowtide.session import new_job_dir

OLD = T.StructType([T.StructField("id", T.LongType())])
NEW = T.StructType([*OLD, T.StructField("note", T.StringType())])


@pytest.fixture
def table(spark):
    return LakeTable(spark, f"{new_job_dir(spark, 'test')}/output/made up topic")


def rows(table, schema=NEW):
    return sorted((tuple(r) for r in table.read(schema).collect()), key=repr)


def test_new_columns_are_null_in_old_rows(spark, table):
    assert table.read(NEW).count() == 0
    table.append(spark.createDataFrame([(1,)], OLD), "a", 0)
    table.append(spark.createDataFrame([(2, "x")], NEW), "a", 1)
    assert rows(table) == rows(table, None) == [(1, None), (2, "x")]


def test_a_batch_lands_once_and_is_counted_both_times(spark, table):
    for _ in range(2):
        assert table.append(spark.range(5), "a", 0, {"n": F.count(F.lit(1)), "top": F.max("id")}) == {"n": 5, "top": 4}
    assert table.read(OLD).count() == 5


def test_merging_keeps_all_rows_and_later_batches(spark, table):
    for batch in range(5):
        table.append(spark.createDataFrame([(batch, f"n{batch}")], NEW).repartition(1), "a", batch)
    before = rows(table)
    assert table.merge_small_files(NEW) == 5 and len(table.files()) == 1
    assert rows(table) == before
    table.append(spark.createDataFrame([(9, None)], NEW), "a", 5)
    assert table.merge_small_files(NEW) == 2 and table.merge_small_files(NEW) == 0
    assert rows(table) == [*before, (9, None)]
    assert len(table.replaced_files()) == 7 and table.drop_replaced_files() == [] == table.replaced_files()
    assert rows(table) == [*before, (9, None)]


def test_a_merge_that_breaks_off_changes_nothing(spark, table):
    for batch in range(3):
        table.append(spark.range(batch, batch + 1), "a", batch)
    before = rows(table, OLD)
    table._write(table.read(OLD), "rewrite", 1)  # all that a merge does before its version counts
    assert rows(table, OLD) == before and len(table.files()) == 3
    assert table.merge_small_files(OLD) == 3
    assert rows(table, OLD) == before


def test_files_of_others_are_only_named(spark, table):
    for batch in range(2):
        table.append(spark.range(3), "a", batch)
    other = LakeTable(spark, table.path)
    files = len(other.files())
    other.merge_small_files(OLD)
    assert len(other.drop_replaced_files()) == files == len(other.replaced_files())


def test_replaced_files_are_not_scanned(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path / "table"))
    table.append(spark.range(1000).repartition(4), "a", 0)
    table.merge_small_files(OLD)
    for file in (tmp_path / "table" / "stream=a" / "batch=0").glob("*.parquet"):
        file.write_bytes(b"made-up rest of a file")
    assert table.read(OLD).count() == 1000
