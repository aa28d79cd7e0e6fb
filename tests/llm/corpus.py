"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École école İstanbul ΟΔΟΣ K",
    "no break separator\x85next\x1cfile\x00null",
    "😀 𝒜 家族 👩\u200d👩\u200d👧 é \ufffd",
    "line\r\nline\r\n\nline\nline\n",
]


def prose(seed: int, n_words: int) -> str:
    """Generate random text that is unlikely to share a phrase with text from another seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, list(enumerate(texts)), "doc_id long, text string")


def column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect a column's values into a list, ordered by ``key``."""
    return df.select(key, name).toArrow().sort_by(key)[name].to_pylist()


def run_reference_sql(sf_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
