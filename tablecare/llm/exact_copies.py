"""Finding texts that occur more than once, byte for byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm import tasks
from tablecare.operators.keys import attach_key_stats


def content_hash(text: Column) -> Column:
    """128 bits that are equal for equal texts."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, keep: Callable[[str], Column] = F.max,
                 content_hash: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document with the group of equal texts it belongs to: ``keep_id`` is the
    document of the group that stays (the largest id, or the smallest with ``keep=F.min``),
    ``group_size`` the number of its documents.

    Documents are grouped by the hash of their text and, within it, by the text itself, so
    different texts never share a group even if their hashes are equal. Copies are combined
    before the shuffle, and each text is sent once however many documents repeat it. The result
    returns to the documents by hash alone, by hash and text if any hash stands for several texts.

    A missing text counts as empty. A missing id never stays, unless the whole group has none.
    Rows that repeat both id and text are all marked alike. An empty table gives no rows;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", content_hash(F.col("text")))
    groups = (texts.groupBy("hash", "text")
              .agg(keep("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .withColumn("text_sha256", F.sha2("text", 256)))
    stored = tasks.stored(groups.drop("text"), "equal-texts")
    if stored.groupBy("hash").count().where("count > 1").isEmpty():
        keys, groups = ["hash"], stored
    else:
        keys = ["hash", "text"]
    total = stored.agg(F.sum("group_size")).first()[0] or 0
    rows = attach_key_stats(texts.select("doc_id", *keys), groups, keys, "group_size", total_rows=total)
    return rows.select("doc_id", "keep_id", "group_size",
                       F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
