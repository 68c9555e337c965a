"""The operators of this package over a folder of parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_dir
from .archives import archive_pages
from .common import use_scratch
from .decontamination import find_leaks
from .embeddings import link_embeddings
from .licences import scan_licences
from .packing import pack_documents
from .passages import remove_later_passages
from .phrases import mine_phrases
from .quality import classify_quality
from .sharding import assign_shards
from .simhash import simhash_groups
from .suffixes import remove_repeats
from .wrappers import extract_text

SHARDS = 16


def rank_file() -> str:
    """Rank file of the byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels; the others are held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = classify_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand elsewhere too."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that an earlier place holds."""
    cleaned = remove_later_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that quote benchmark items, with the items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), rank_file())


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their capture index."""
    use_scratch(spark)
    captures = archive_pages(read_table(spark, data_dir, "pages"), work_dir(spark, "archives"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return captures.select(*first, *[c for c in captures.columns if c not in first])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to sixteen shards, with their places after one more is added."""
    return assign_shards(read_table(spark, data_dir, "documents"), "doc_id", SHARDS)


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest fixed phrases of each language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what its host adds around it."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
