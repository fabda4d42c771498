"""From raw documents to training input: drop poor text, near copies and leaked benchmark
items, mask personal data, and encode what is left as pieces.

Every stage takes (spark, docs, folder) and returns a frame that is stored before the next one
reads it; ``folder`` holds the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare import session
from tablecare.llm import (decontamination, importance_resampling, near_duplicates, personal_data,
                           piece_transducer)
from tablecare.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return importance_resampling.selected_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return piece_transducer.encode_documents(docs, piece_transducer.default_model())


STAGES = [
    ("quality selection", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the encoded documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = session.new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
