import os

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, line string, counts string"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Documents of (id, text), with further columns whose names operators might use themselves."""

    def make(rows) -> DataFrame:
        return spark.createDataFrame([(i, text, None, "web", None, "k", "l", "c") for i, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
