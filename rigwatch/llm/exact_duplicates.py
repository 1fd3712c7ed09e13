"""Exact de-duplication through recipes of content-defined chunks.

A text is cut where its own content says so: at the first line or sentence end
after ``LEAST`` characters. Chunks that occur in many documents get one
identifier each, and a document becomes the ordered list of its chunks'
identifiers. Equal lists are equal texts, so long texts are read once and never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.text import ascii_lower

#: Characters of a chunk, but for the last one of a text.
LEAST, MOST = 512, 4096
_CHUNK = rf"(?s).{{{LEAST},{MOST - 1}}}?[\n.!?。]|.{{1,{MOST}}}"


def recipes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as lists of chunk identifiers: ``id``, ``text_sha256``, ``recipe``.

    An identifier is the chunk's 64-bit hash. Where different chunks share a
    hash, by their SHA-256, it is the SHA-256 instead.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    plain = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    chunks = plain.select(
        "id",
        F.sha2("text", 256).alias("text_sha256"),
        F.posexplode_outer(F.regexp_extract_all("text", F.lit(_CHUNK), F.lit(0))).alias("place", "chunk"),
    ).select(
        "id",
        "text_sha256",
        "place",
        F.when(F.col("chunk").isNotNull(), F.xxhash64("chunk")).alias("hash"),
        F.unhex(F.sha2("chunk", 256)).alias("digest"),
    )
    digests = chunks.groupBy(F.col("hash").alias("shared"))
    shared = digests.agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")
    identifier = F.when(F.col("shared").isNull(), F.unhex(F.hex("hash"))).otherwise(F.col("digest"))
    step = F.when(F.col("place").isNotNull(), F.struct("place", identifier.alias("chunk")))
    return (
        chunks.join(shared.select("shared"), F.col("hash") == F.col("shared"), "left")
        .groupBy("id", "text_sha256")
        .agg(F.sort_array(F.collect_set(step)).alias("steps"))
        .select("id", "text_sha256", F.col("steps.chunk").alias("recipe"))
    )


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts that are equal but for the case of A-Z.

    One row per document: ``id_col``, ``keep_id`` (largest id of the group, null
    if it has none), ``group_size``, ``kept`` and ``text_sha256`` of the
    lower-cased text. A null text equals the empty text. Rows that repeat both
    id and text are one document. Other columns are left out.
    """
    documents = recipes(docs, id_col, text_col)
    groups = documents.groupBy(F.col("recipe").alias("same")).agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return documents.join(groups, F.col("recipe") == F.col("same")).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each group of equal texts."""
    kept = find_exact_duplicates(docs, id_col, text_col).where("kept")
    kept = kept.select(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    # The caller's columns stay in one, so that no name can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest.alias("sha"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "sha"]).select("row.*")
