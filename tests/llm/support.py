"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shotwise.functions.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "key row size text_hash node rank count bucket block words ids position weight target taken digest first "
    "number score margin toxic identity kept shard place _range"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source]) rows and add CONFLICTING_COLUMNS."""
    records = [
        (doc_id, text, None, source[0] if source else None, len(text or ""))
        for doc_id, text, *source in rows
    ]
    df = create_local_df(spark, records, DOCUMENT_SCHEMA).repartition(partitions)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and very long texts, null and reused IDs, duplicates and special characters."""
    long_text = " ".join(generate_random_words(random.Random(0), 220_000, 10**9))
    return [
        (-(2**63), None),
        (2**63 - 1, ""),
        (900, " \t\r\n"),
        (None, "A text without an id"),
        (None, "Another text without an id"),
        (901, "a text without an id"),
        (902, "One row that comes three times over and over"),
        (902, "One row that comes three times over and over"),
        (902, "One row that comes three times over and over"),
        (903, "one id"),
        (903, "with two different texts"),
        (904, "ÉCOLE été \x00 \U0001f600 漢字 <|endoftext|>"),
        (905, "école été \x00 \U0001f600 漢字 <|endoftext|>"),
        (906, "x" * 70_000),
        (907, long_text),
    ]


def find_connected_components(
    n_rows: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each row, using brute-force pairwise comparison."""
    components = [{row} for row in range(n_rows)]
    for row in range(n_rows):
        for other in range(row):
            if other not in components[row] and has_edge(row, other):
                merged = components[row] | components[other]
                for member in merged:
                    components[member] = merged
    return components


def min_non_null_id(ids) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)
