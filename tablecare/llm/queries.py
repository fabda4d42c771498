"""The corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare import session
from tablecare.llm import (decontamination, exact_copies, importance_resampling, licence_digests,
                           maxent_lm, near_duplicates, phrase_fingerprints, piece_transducer,
                           repeated_passages, token_files)
from tablecare.llm import personal_data as personal_data_spans
from tablecare.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one kept."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder))


def phrase_fingerprints_with_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, its edited copy and its likeness to the next one."""
    return phrase_fingerprints.compare_with_edits(documents(spark, folder))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as files and describe what reading them back gives."""
    path = session.new_run_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, folder), path, tokenizer)
    return token_files.read_token_files(spark, path, with_ids=False)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated 200-byte passage leaves of each document."""
    return repeated_passages.remove_repeated_passages(documents(spark, folder), with_text=False)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, re-parameterised ones included."""
    return decontamination.benchmark_matches(documents(spark, folder), read_table(spark, folder, "benchmark"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether the resampling selects it."""
    return importance_resampling.select_documents(documents(spark, folder), read_table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts per kind, a digest of the plain spans and
    all spans as text."""
    found = personal_data_spans.find_personal_data(documents(spark, folder))

    def places(kind):
        # A second parameter of the lambda would receive the position in the array.
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    plain = F.array_join(F.flatten(F.array(*[places(kind) for kind in personal_data_spans.KINDS])), ",")
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data_spans.KINDS],
        F.sha2(plain, 256).alias("base_sha256"),
        F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
        .alias("spans"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices in the documents."""
    return licence_digests.find_licences(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under the language model and a unigram baseline."""
    return maxent_lm.score_documents(documents(spark, folder))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with the outcome of decoding them again."""
    return piece_transducer.encode_documents(documents(spark, folder), piece_transducer.default_model())


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one kept."""
    return exact_copies.exact_copies(documents(spark, folder))
