"""From raw documents to token ids: filter, remove near duplicates and benchmark text, encode.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept.  ``run`` writes every stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import stage
from fleetpulse.llm.byte_pairs import encode_texts
from fleetpulse.llm.decontamination import clean_documents
from fleetpulse.llm.ngram_join import first_of_each_group
from fleetpulse.llm.quality_rules import kept_documents
from fleetpulse.llm.toxicity import civil_documents
from fleetpulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return kept_documents(docs, read_table(spark, data_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that aren't predicted to be toxic."""
    return civil_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids: ``doc_id``, ``n_tokens``, ``ids``."""
    return encode_texts(docs, keep=["doc_id"]).select("row.doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
