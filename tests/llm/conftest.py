import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string"


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def texts(spark, data_dir):
    """Id and text of the test documents."""
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts or (id, text) rows that a test made up."""

    def make(*rows):
        rows = [r if isinstance(r, tuple) else (k, r) for k, r in enumerate(rows)]
        return spark.createDataFrame([(*r, "en") for r in rows], DOCUMENTS)

    return make
