import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows."""

    def make(rows):
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS)

    return make
