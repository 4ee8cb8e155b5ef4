import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """The folder of public vocabulary files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark):
    """Make a documents table from (doc_id, text) rows, with extra columns whose names operators also use."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1) for i, t in rows], "doc_id long, text string, ids string, bits int"
        )

    return make
