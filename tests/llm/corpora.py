"""Synthetic texts and documents for tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
MAX_LONG = 2**63 - 1
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "FOUND",
    "cut",
    "spans",
    "words",
    "count",
    "hash",
    "shuffled",
    "column_0",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of synthetic lowercase words, each with one to four syllables."""
    syllables = "ba ke di lo mu na re si to vu ran tel".split()
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "".join(
            syllables[n // 12**pos % 12] for pos in range(4) if n >= 12**pos or not pos
        )
        for n in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, plus a duplicate row and a null id."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "É\u00a0é 😀\x00 ÄB\u2003c",
        generate_text(first_id, 30_000),
    ]
    duplicate_row = (first_id + 9, generate_text(first_id + 1, 70))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(first_id + 2, 70)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect rows as dicts and assert that the conflicting columns passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows
