from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from changeflow.llm.documents import BATCH_BYTES_SETTING
from changeflow.llm.exchange import FAN_OUT_SETTING, SHARD_BYTES_SETTING
from changeflow.llm.jaccard import TILE_ROWS_SETTING
from changeflow.llm.plans import END_ID, TOKENIZER_FILE, standard_encoder
from changeflow.session import session_settings
from tests.llm.corpus import make_edge_case_rows, documents

# Force a small corpus through the large-scale code paths: many batches, shards and tiles,
# multi-hop shuffles, and no broadcast joins.
LARGE_SCALE_SETTINGS = {
    BATCH_BYTES_SETTING: "6000",
    SHARD_BYTES_SETTING: "6000",
    FAN_OUT_SETTING: "6",
    TILE_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return documents(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def encoder(spark):
    return standard_encoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
