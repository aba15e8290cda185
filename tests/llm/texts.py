"""Synthetic test texts and helpers for building DataFrames from them."""

import random
import string
from collections.abc import Iterable
from functools import cache

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.tokenizer import Tokenizer
from hearthbook.operators.compose import create_report_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(count: int, seed: int, letters: str = "aeioulmnrst") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(num_words: int, seed: int, letters: str = "aeioulmnrst") -> str:
    """Generate ``num_words`` random words, grouped into eight-word sentences."""
    random_words = words(num_words, seed, letters)
    return " ".join(
        " ".join(random_words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


LONG_TEXT = generate_text(120_000, seed=1)

# Covers null, empty, whitespace-only, short and very long texts, special characters, a duplicate row and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "Word"),
    (5, LONG_TEXT),
    (
        6,
        "ÉCOLE İstanbul ΟΔΟΣ\u00a0 語。😀 a\x00b e\u0301 \ufeff\uffff <|endoftext|> 12 #$",
    ),
    (7, generate_text(40, seed=2)),
    (7, generate_text(40, seed=2)),
    (-8, "12 + 34 = 46"),
    (None, generate_text(30, seed=3)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_report_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with those used by the operator under test, plus one with a dotted name."""
    return df.withColumns({name: F.lit("mine") for name in (*column_names, "odd.name")})


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return _library(tokenizer).encode(text or "", add_special_tokens=False).ids


@cache
def _library(tokenizer: Tokenizer) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(tokenizer.definition)
