import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                        StructField("score", StringType()), StructField("id", StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from texts; it has two more columns with common names."""
    def make(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]
