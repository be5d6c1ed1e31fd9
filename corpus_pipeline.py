"""From raw documents to packed training windows: the corpus operators one after another.

Each stage takes the documents that the one before kept.  All but the last
return the columns of ``documents``; :func:`run` writes every stage's result as
Parquet on shared storage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.bloom import bloom_filter, possible
from quotelake.llm.chunk_recipes import without_copies
from quotelake.llm.language import identify_languages, learn_dictionaries
from quotelake.llm.lsh_forest import near_duplicates
from quotelake.llm.mixing import mix_sources
from quotelake.llm.packing import pack_documents
from quotelake.llm.queries import EPOCHS, TOKENIZER
from quotelake.llm.tables import keeping_columns, stored
from quotelake.session import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and name it where it was missing."""
    dictionaries = learn_dictionaries(docs)
    return keeping_columns(docs, lambda rows: identify_languages(rows, dictionaries).where("NOT rejected")
                           .withColumn("lang", F.coalesce("lang", "lang_pred")))


def no_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one of all documents with the same text."""
    return without_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group that shares four fifths of its five-word passages."""
    copies = stored(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-copy-ids")
    doc_id = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("null"))
    listed = possible(bloom_filter(copies.select(doc_id.alias("key"))), doc_id)
    return docs.where(~listed).union(docs.where(listed).join(copies, "doc_id", "left_anti").select(docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat sources, large ones less often, in random order."""
    return keeping_columns(docs, lambda rows: mix_sources(rows, epochs=EPOCHS))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in full training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [("language", known_language), ("exact copies", no_copies), ("near copies", no_near_copies),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
