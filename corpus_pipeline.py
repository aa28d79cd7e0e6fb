"""Five-stage pipeline that converts raw documents into training tokens.

Cheap per-document filters run first to reduce the input to the cross-document stages. Boilerplate
is removed before fingerprinting so that duplicates match across different site templates.
Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All but the
last preserve their input columns, regardless of name. Every stage processes text without
truncation, accepts nulls in any column, and returns an empty result for empty input. Duplicate
rows are processed identically until ``near_dedup`` deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from tillhouse.llm import bpe
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_dedup import remove_boilerplate
from tillhouse.llm.quality_rules import filter_by_quality
from tillhouse.llm.queries import default_tokenizer, read_table
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.operators.frames import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents left blank as a result.

    A document duplicated across many sources keeps its body and is handled by ``near_dedup``.
    """
    removed_count_col = unique_column_name(docs, "removed")
    is_changed = col(removed_count_col) > 0
    return (
        remove_boilerplate(docs, count_column=removed_count_col)
        .filter(~is_changed | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .drop(removed_count_col)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group, keeping a single row with the lowest document ID."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``. ``round_trips`` is true if decoding restores it."""
    tokenizer = default_tokenizer()
    decoded_col = unique_column_name(docs, "decoded")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return (
        bpe.round_trip(docs, tokenizer, output_column=decoded_col)
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .withColumn("round_trips", col(decoded_col) == text_bytes)
        .drop("text", decoded_col)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
