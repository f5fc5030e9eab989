"""A small test corpus of edge cases. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Extra columns whose names collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "variant",
    "row",
    "shard",
    "spans",
    "kept",
    "matches",
    "keep",
    "digest",
    "column_0",
    "key",
    "a.b",
)

_SYLLABLES = ("ka", "Lo", "mi", "né", "su", "ß", "to", "ra")
WORDS = [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "n", "sandsands", ",")
]


def generate_words(seed: int, length: int) -> list[str]:
    """Sample `length` words from a Zipf distribution over `WORDS`."""
    return random.Random(seed).choices(
        WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=length
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case corpus as (doc_id, text) rows."""
    rng = random.Random(7)
    base = generate_words(1, 120)
    passage = generate_words(2, 45)
    word_lists = [generate_words(100 + seed, rng.randint(1, 150)) for seed in range(25)]
    word_lists += [
        [
            *generate_words(200 + seed, seed),
            *passage,
            *generate_words(300 + seed, 30 - seed),
        ]
        for seed in range(30)
    ]
    for n_edits in [0, 0, 0, *range(1, 6), *[1] * 12, *[2] * 10]:
        edit_positions = rng.sample(range(len(base)), n_edits)
        word_lists.append(
            [
                f"edit{rng.random()}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    overlap_source = generate_words(3, 200)
    word_lists += [overlap_source[start : start + 100] for start in range(0, 100, 10)]
    word_lists += [
        ["la"] * 400,
        ["la"] * 13,
        ["tick", "tock"] * 90,
        generate_words(4, 60) * 2,
        [*generate_words(5, 6000), *base[:40]],
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        "\n\t".join(base),
        " ".join(base).upper(),
        "x" * 900,
        "\0" * 300 + " \0",
        "two words",
        "TWO  words",
    ]
    texts += [None, None, "", " \n ", "a   b 😀  it's <|endoftext|> 's  \n x"]
    ids = rng.sample(range(-5, 400), len(texts))
    rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        rows[3],
        (ids[4], texts[30]),
        (None, texts[5]),
        (None, " ".join(generate_words(6, 50))),
        (2**62, texts[6]),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, adding a nullable `lang` and the conflicting columns."""
    docs = create_df(spark, "doc_id long, text string", *rows).coalesce(3)
    lang = (
        F.when(F.col("doc_id") % 3 == 0, "en")
        .when(F.col("doc_id") % 3 == 1, "de")
        .alias("lang")
    )
    return docs.select(
        "*", lang, *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None, lower: bool = False) -> tuple[bytes, ...]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    data = (text or "").encode()
    return tuple((data.lower() if lower else data).split())


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]
