"""Queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.decontamination import find_benchmark_items
from scorebook.llm.language_model import score_documents
from scorebook.llm.line_rules import clean_lines
from scorebook.llm.near_duplicates import near_duplicate_groups
from scorebook.llm.packing import pack_documents
from scorebook.llm.quality_classifier import classify, train_classifier
from scorebook.llm.repeated_passages import remove_repeated_passages
from scorebook.llm.sharding import assign_shards
from scorebook.llm.token_files import scan_documents, write_token_files
from scorebook.llm.url_rules import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
    url_path,
)
from scorebook.operators.joins import lookup_join
from scorebook.workspace import new_folder

END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
SHARDS = 40
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at a similarity threshold of 0.85 and flag the document to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), min_similarity=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in documents with smaller ids, returning the cleaned text and removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, the lines removed by each rule, and whether the document is kept."""
    return clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as flat token files, then read the files back to count tokens per document."""
    manifest = write_token_files(
        read_table(spark, data_dir, "documents"), new_folder(spark, "tokens")
    )
    return (
        scan_documents(manifest)
        .join(manifest, ["path", "ordinal"])
        .select("doc_id", "n_tokens", "terminated")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), END_OF_DOCUMENT)
    ids_crc32 = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the site rules, falling back to rules mined from pages of low-quality or toxic documents.

    A page's URL path ends with the id of its document.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    should_block = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").where(F.col("doc_id").isNotNull())
    url_doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d+)\D*$", 1).try_cast(
        "long"
    )
    examples = lookup_join(
        pages.withColumn("doc_id", url_doc_id),
        labels.groupBy("doc_id").agg(F.bool_or(should_block).alias("blocked")),
        ["doc_id"],
    )
    classified = classify_urls(pages, SITE_RULES, mine_block_rules(examples))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count, returning each one's position, size and text checksum."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    with_matches = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return with_matches.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.array_min("matches.distance").alias("least_distance"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with one of five folds held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = classify(docs, train_classifier(docs, labels), MIN_QUALITY)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
