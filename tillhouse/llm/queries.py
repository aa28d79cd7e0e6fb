"""Run each operator with its production parameters on a directory of Parquet tables.

Results have one row per input row. Long outputs are reduced to digests so that results can be
compared cheaply between runs or against another implementation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm import bpe, quality_rules
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_text, train_without_labels
from tillhouse.llm.language_id import identify_language, train_filters
from tillhouse.llm.line_dedup import remove_boilerplate
from tillhouse.llm.secret_scan import KNOWN_PATTERNS, scan_secrets
from tillhouse.llm.sharding import ShardTree, assign_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.session import scratch_folder

_ID_BYTES = 8


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.from_rank_file(Path(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after adding a 25th."""
    tree = ShardTree.regular(regions=2, racks_per_region=3, shards_per_rack=4)
    text = text_or_empty("text").cast("binary")
    doc_metadata = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, tree).select(
        *doc_metadata.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        tree.grown().shard_of(col("doc_id")).alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and a digest of known-pattern secrets, plus the ``spans`` of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip pages through WARC files in the scratch directory and return record metadata."""
    pages = read_table(spark, tables_dir, "pages")
    archive_dir = scratch_folder(spark, "archives")
    id_type = pages.schema["page_id"].dataType
    write_warc(pages, archive_dir)
    return read_warc(spark, archive_dir, split_bytes=4 << 20).select(
        col("record_id").try_cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").try_cast(id_type).alias("refers_to"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document metrics and ``kept``. ``base_failed`` flags short or repetitive text."""
    docs = read_table(spark, tables_dir, "documents")
    n_words = col("n_words")
    base_failed = (n_words < 10) | (100 * col("n_repeat_words") > 20 * n_words)
    return quality_rules.apply_rules(docs, measures=quality_rules.METRICS).select(
        "doc_id", *quality_rules.METRICS, base_failed.alias("base_failed"), "kept"
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, not counting duplicate documents."""
    cleaned = remove_boilerplate(read_table(spark, tables_dir, "documents"))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and of the decoded bytes."""
    docs = read_table(spark, tables_dir, "documents")
    return bpe.round_trip(docs, default_tokenizer(), packed=True).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    filters = train_filters(docs.filter(~col("held_out")))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, train_without_labels(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
