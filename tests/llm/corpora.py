"""Builders for small synthetic corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# The operators' internal and output column names, plus one that requires backtick quoting.
CLASHING_NAMES = (
    *(
        "id",
        "row",
        "key",
        "hash",
        "blob",
        "score",
        "label",
        "name",
        "node",
        "vector",
        "bytes",
    ),
    *("fingerprint", "findings", "start", "ids", "draw", "place", "slot", "a.b"),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "x",
    "two words",
    "  Leading and   TRAILING space \n",
    "12 345 -- ?!",
    "Ünï çödé 漢字 🙂🙂   no break \x00 nul \x1c \x85 end",
    "a" * 3000,
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CLASHING_NAMES`` that ``df`` does not already have."""
    extra_columns = [
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus the clashing columns."""
    df = spark.createDataFrame(
        rows, f"doc_id LONG, text STRING{extra_schema}"
    ).coalesce(3)
    return with_clashing_columns(df)


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and add edge cases, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def random_text(
    seed: int, num_words: int, syllables: str = "ka ri mo ten su la pe dor"
) -> str:
    """Generate ``num_words`` random words, each made of one to three of the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
