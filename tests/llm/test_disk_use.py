"""Test peak disk usage during corpus quality scoring. All text is synthetic."""

import random
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from changeflow.llm.documents import BATCH_BYTES_SETTING
from changeflow.llm.exchange import Exchange
from changeflow.llm.quality import rate_quality, train_kneser_ney
from changeflow.llm.steps import STEP_SETTINGS, StepStore
from changeflow.llm.vocabulary import encode_corpus
from changeflow.session import session_settings
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import generate_words

DISTINCT_WORDS = 30_000
HASH_BYTES = 8 * DISTINCT_WORDS


def file_sizes(directories, pattern: str) -> dict[Path, int]:
    sizes = {}
    for file in (
        file for directory in directories for file in Path(directory).rglob(pattern)
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def shuffle_file_sizes(spark) -> dict[Path, int]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return file_sizes(local_dirs, "shuffle_*.data")


def checkpoint_file_sizes(spark) -> dict[Path, int]:
    return file_sizes([spark.conf.get("spark.checkpoint.dir")], "part-*")


def added_bytes(before: dict[Path, int], after: dict[Path, int]) -> int:
    return sum(size for file, size in after.items() if file not in before)


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[int]:
    """Record the shuffle bytes written by each step. Cleanup is disabled so that the files can be measured."""
    sizes, original_stage = [], StepStore.stage

    def stage_and_measure(steps, df):
        before = shuffle_file_sizes(spark)
        staged_df = original_stage(steps, df)
        sizes.append(added_bytes(before, shuffle_file_sizes(spark)))
        return staged_df

    monkeypatch.setitem(
        STEP_SETTINGS,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "false",
    )
    monkeypatch.setattr(StepStore, "stage", stage_and_measure)
    return sizes


@pytest.fixture
def distinct_words(spark):
    return create_df(
        spark, "text string", (" ".join(f"w{i}" for i in range(DISTINCT_WORDS)),)
    )


@pytest.fixture(scope="module")
def trained(spark):
    with StepStore(spark) as steps:
        yield train_kneser_ney(
            create_df(spark, "text string", (" ".join(generate_words(0, 500)),)),
            3,
            steps,
        )


def test_untrusted_text_is_not_shuffled_when_trusted_ids_exceed_broadcast_threshold(
    as_if_large, spark, shuffled
):
    # The first 20 texts are trusted. Each remaining text is a single long word that compresses poorly.
    texts = [
        (
            " ".join(generate_words(i, 30))
            if i < 20
            else random.Random(i).randbytes(9000).hex()
        )
        for i in range(200)
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, lang string",
        *((i, text, "en") for i, text in enumerate(texts)),
    )
    assert rate_quality(docs, spark.range(20).toDF("doc_id")).count() == len(texts)
    assert 0 < max(shuffled) < sum(map(len, texts)) / 10


def test_saving_vocabulary_cleans_up_word_shuffle_files(
    spark, distinct_words, monkeypatch
):
    before = shuffle_file_sizes(spark)
    remaining_bytes = []
    original_parquet = DataFrameWriter.parquet

    def write_and_measure(*args, **kwargs):
        original_parquet(*args, **kwargs)
        remaining_bytes.append(added_bytes(before, shuffle_file_sizes(spark)))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    with StepStore(spark) as steps:
        encode_corpus(
            distinct_words,
            F.lit(True),
            Exchange(2, 2, 256),
            steps,
            steps.new_location(),
        )
    assert max(remaining_bytes) < HASH_BYTES / 2


def test_word_hash_checkpoints_are_deleted_before_batch_encoding(
    spark, trained, distinct_words, monkeypatch
):
    vocabulary, _ = trained
    before = checkpoint_file_sizes(spark)
    checkpoint_bytes = []
    original_stage = StepStore.stage

    def measure_and_stage(steps, df):
        checkpoint_bytes.append(added_bytes(before, checkpoint_file_sizes(spark)))
        return original_stage(steps, df)

    monkeypatch.setattr(StepStore, "stage", measure_and_stage)
    with StepStore(spark) as steps:
        vocabulary.encode(distinct_words, False, steps)
    assert max(checkpoint_bytes) > HASH_BYTES and checkpoint_bytes[-1] < HASH_BYTES / 2


def test_multi_hop_shuffle_does_not_double_peak_scoring_shuffle_size(
    spark, trained, shuffled
):
    vocabulary, model = trained
    docs = create_df(
        spark,
        "text string",
        *((" ".join(generate_words(seed, 5000)),) for seed in range(100)),
    ).coalesce(1)
    with StepStore(spark) as steps, session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        corpus = vocabulary.encode(docs, False, steps)
        scores = []
        peak_bytes = []
        for fan_out in (256, 6):
            shuffled.clear()
            scores.append(model.score(corpus, Exchange(8, 8, fan_out), steps).collect())
            peak_bytes.append(max(shuffled))
    assert_same_rows(*scores)
    assert peak_bytes[1] < 1.5 * peak_bytes[0]
