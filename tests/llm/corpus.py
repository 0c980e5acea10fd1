"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or ing ed".split(),
    "de": "sch ei ie ch ung be ge ver keit au ü ß zu pf".split(),
    "el": "κα λο πο τη ση μα ρι νε ος ου φι δε".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÀÉ İstanbul ǅ ß  non breaking spaces\x1c\x85 here",
    "nul \x00 bytes \x00\x00 and 🙂🙂 漢字かな",
    "it's 12345 o'clock,   isn't it?\n\n  ",
    "x" * 5_000,
    "same same same same same same",
]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    lengths = (rng.choice((1, 2, 2, 3, 3, 4)) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def replace_every_nth_word(text: str, n: int, seed: int = 0) -> str:
    """Return `text` with every `n`th word replaced by a placeholder."""
    words = text.split()
    for index in range(seed % n, len(words), n):
        words[index] = f"other{seed}x{index}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Sequence[str | None],
) -> DataFrame:
    """Create a documents DataFrame with extra string `columns`. `ids` defaults to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
