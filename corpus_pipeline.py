"""From raw documents to packed training sequences.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus")

reads ``documents.parquet`` in that folder and takes it through ``STAGES``. Each
stage is stored before the next one starts, in the folder that
``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from rigwatch.llm.checkpoints import stored
from rigwatch.llm.queries import documents, tokenizer_path

#: Texts with this share of their shingles in common are versions of one text.
SIMILARITY_PERCENT = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_duplicates.drop_near_duplicates(docs, percent=SIMILARITY_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document piece with their place in sequences of 2048 tokens
    and a checksum."""
    pieces = packing.token_pieces(docs, tokenizer_path())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")), ["doc_id", "piece"])


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_version),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage for the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
