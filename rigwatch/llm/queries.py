"""The operators over whole tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm import (
    alignment,
    exact_duplicates,
    fill_in_middle,
    fingerprints,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_text,
    secret_scan,
    token_counts,
    warc,
)
from rigwatch.session import work_dir
from rigwatch.sources.tables import table_path

#: Documents above this number of tokens need cutting before training.
TOKEN_LIMIT = 512


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes of each document."""
    rows = mixing.mix(documents(spark, data_dir))
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document piece in training sequences, with a checksum of its ids."""
    pieces = packing.token_pieces(documents(spark, data_dir), tokenizer_path())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack(pieces, ["doc_id", "piece"])
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts per known kind, a digest of their places, all places."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *map(count, secret_scan.PATTERNS),
        F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"),
        secret_scan.span_list(F.sort_array(F.concat("base", "random"))).alias("spans"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it is over the limit."""
    counts = token_counts.count_tokens(documents(spark, data_dir), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict per document."""
    return quality.measure_quality(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts per document, and which of them stays."""
    return exact_duplicates.find_exact_duplicates(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices per document."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives in the work folder and read back from them."""
    path = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return warc.read_archives(spark, path)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of similar texts per document, and which of them stays."""
    return near_duplicates.find_near_duplicates(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat earlier text, and a digest of the rest."""
    rows = repeated_text.remove_repeats(documents(spark, data_dir))
    return rows.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its group of documents with similar ones."""
    rows = fingerprints.find_similar(documents(spark, data_dir))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.select("doc_id", digits.alias("fingerprint"), "component_id")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged for filling in the middle, with digests of the
    new text and of the text rebuilt from it."""
    again = fill_in_middle.restored(F.col("output"), F.col("form"))
    return fill_in_middle.rearrange(documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(again, 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens match in each document, and how common the matches are."""
    files = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    rows = alignment.align(documents(spark, data_dir), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.count_pairs(rows.withColumn("groups_sha256", digest).drop("groups"), *files)
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
