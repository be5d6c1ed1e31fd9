"""Corpus jobs over the tables of one data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import archives, centroids, chunk_recipes, isolation_forest, language, lsh_forest, mixing, packing, shuffling, weak_labels
from quotelake.session import new_work_dir, table_path

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24
EPOCHS = 4.0    # mean number of times the mixed corpus repeats the text; of sources of one size, 2 % of documents are left out


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document.

    A quarter of the documents, chosen by a checksum of their id, teaches
    nothing, so that accuracy can be measured on it (``held_out``).
    """
    docs = _read(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    return (language.identify_languages(docs.select("doc_id", "text"), dictionaries)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training window and a checksum of its tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return (packing.pack_documents(_read(spark, data_dir, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                    "window", "step_group"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and which documents the rules and the isolation forest keep."""
    return isolation_forest.filter_by_rules(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return lsh_forest.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in equally long shards, with its size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return (shuffling.assign_shards(rows, ["doc_id", "size", "text_crc32"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report what reading them back gives."""
    root = new_work_dir(spark, "archives")
    archives.write_archives(_read(spark, data_dir, "pages"), root)
    return archives.read_archives(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents from a classifier that overlapping rules have taught."""
    return weak_labels.classify_quality(_read(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one that stays."""
    return chunk_recipes.exact_duplicates(_read(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in random order, each source weighted by the square root of its size."""
    return mixing.mix_sources(_read(spark, data_dir, "documents"), epochs=EPOCHS)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with every vector's distance from its centroid."""
    return centroids.cluster_vectors(_read(spark, data_dir, "embeddings")).drop("centroid")
