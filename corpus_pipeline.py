"""From raw documents to packed training sequences.

``python corpus_pipeline.py TABLES RESULT`` runs all stages over the tables in
one folder and writes the sequences to another.  Each stage takes the
documents that the one before it kept.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tablepipes.llm.decontamination import drop_contaminated
from tablepipes.llm.exact_dedup import drop_exact_duplicates
from tablepipes.llm.near_dedup import drop_near_duplicates
from tablepipes.llm.packing import pack_documents
from tablepipes.llm.quality import drop_poor_documents
from tablepipes.llm.token_ids import tokenizer_path
from tablepipes.session import build_session, scratch_path
from tablepipes.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_equal_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but one of the documents whose texts are equal."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents in sequences of 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_documents),
    ("near dedup", keep_one_of_similar_documents),
    ("benchmark decontamination", keep_clean_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared scratch folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
