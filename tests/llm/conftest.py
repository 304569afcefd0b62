import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """Make a documents table from texts; the doc_ids count from 0."""

    def make(texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    return make
