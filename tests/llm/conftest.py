import pytest
from pyspark.sql import types as T

#: Documents with odd rows: nulls, empty and blank texts, copies of a row, and columns named like those the operators use.
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("id", T.StringType()), T.StructField("node", T.StringType()),
                       T.StructField("start", T.StringType()), T.StructField("fingerprint", T.StringType()),
                       T.StructField("label", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def make(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", None, "y", "z", "w") for r in rows], SCHEMA)
    return make
