"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\0",
    "naïve Éa 😀 漢字\u00a0\u2028end",
    "a" * 3000,
    "ab " * 900,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOCABULARY = [
    prefix + suffix
    for prefix in "bdklmnprstvzé"
    for suffix in "a e i o u an er in os".split()
]
# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "row block hits fields bitmaps shard host score spans count root key".split()
)


def prose(rng: random.Random, num_words: int) -> str:
    """Generate random text in which words earlier in the vocabulary occur more often."""
    weights = [1 / rank for rank in range(3, len(_VOCABULARY) + 3)]
    return " ".join(rng.choices(_VOCABULARY, weights, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, rng.randint(1, 2))
    return " ".join(words)


def numbered(texts: list[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("mine")
        for name in [*_CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
