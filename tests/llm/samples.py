"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import create_local_df

_SYLLABLES = [
    onset + vowel for onset in "bklmnprstv" for vowel in ("a", "é", "i", "or", "un")
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences of up to ten."""
    tokens = words(rng, count)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return ``(doc_id, text, source)`` rows covering edge cases.

    Includes nulls, blanks, duplicate texts, duplicate IDs and a very long text.
    """
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    return [
        (1, duplicate_text, "a"),
        (2, duplicate_text, None),
        (2, duplicate_text, None),
        (3, None, "a"),
        (4, "", "b"),
        (5, " \t\n", "b"),
        (6, f"{long_text} {duplicate_text}", "b"),
        (7, "a lesser text", "a"),
        (7, "\U0001f3d4 the greater text", "a"),
        (None, duplicate_text, "a"),
        (None, None, None),
    ]


def edge_case_texts() -> dict[int, str | None]:
    """Return the expected text per non-null ID in :func:`edge_case_rows` after deduplication."""
    return {doc_id: text for doc_id, text, _ in edge_case_rows() if doc_id is not None}


def documents(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str | None]
) -> DataFrame:
    """Create a multi-partition DataFrame from texts by ID or ``(doc_id, text, source)`` rows."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    records = (dict(zip(("doc_id", "text", "source"), row)) for row in rows)
    return create_local_df(
        spark, records, "doc_id long, text string, source string"
    ).repartition(3)
