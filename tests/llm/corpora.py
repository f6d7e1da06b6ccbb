"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartilha.operators.frames import create_local_df

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "shi", "na", "ko", "ze"],
    "gr": ["grö", "schl", "berg", "ung", "ach", "tür", "wei", "ß"],
    "ру": ["ра", "ду", "жи", "ло", "не", "ство", "ки", "ям"],
}

# Inputs every operator must handle: null, empty, whitespace-only, no letters and unusual characters.
EDGE_CASE_TEXTS = [None, "", " \t\n", "\n\n", "12 34", "a", "\0", "🙂 ▁ İß x\r\ny"]


def words(rng: random.Random, n_words: int, language: str = "ka") -> list[str]:
    """Generate random words from the given language's syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int, language: str = "ka") -> str:
    """Generate a line of space-separated synthetic words."""
    return " ".join(words(rng, n_words, language))


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a copy of `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for idx in rng.sample(range(len(tokens)), n_edits):
        tokens[idx] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def generate_low_quality_text(rng: random.Random, n_words: int) -> str:
    """Generate an uppercase, symbol-heavy line that a quality filter should reject."""
    suffix = rng.choice(["!!", "###", " |"])
    return " ".join(word.upper() + suffix for word in words(rng, n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    return create_local_df(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns set to 'mine' to test for name collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("mine")))
