"""Finding known licences by the digest of their canonical text.

Case, punctuation, white space, copyright lines and equivalent spellings are levelled out; the
digest of the rest is joined to the digests of known licences. A document is looked up as a
whole, and so is each of its lines, where licence notices stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm import licence_texts

COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|all rights reserved)[^\n]*$"
# Spellings that mean the same in a licence, as (pattern, replacement).
SPELLINGS = [("licenc", "licens"), (r"\b(fav|hon|lab)our", "$1or"), ("isation", "ization"),
             ("dgement", "dgment"), ("https", "http")]
MOST_SENT = 100_000


def canonical(text: Column) -> Column:
    """Lower-case words with one space between them and levelled spellings."""
    out = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    for pattern, usual in SPELLINGS:
        out = F.regexp_replace(out, pattern, usual)
    return F.trim(out)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark, known: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Digests (digest, licence, kind) of known licence texts (identifier, kind, text), with
    their own copyright lines and without."""
    rows = spark.createDataFrame(known or licence_texts.known(), "licence string, kind string, text string")
    forms = F.array("text", F.regexp_replace("text", COPYRIGHT_LINE, ""))
    return (rows.select("licence", "kind", F.explode(forms).alias("text"))
            .select(digest(F.col("text")).alias("digest"), "licence", "kind").distinct())


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Licences found: doc_id, licence, scope ("document" or "line"), n_found.

    Documents without a known licence, missing and empty texts and lines of marks alone give no row.
    Rows without an id are reported with a missing id; rows that repeat an id are counted together.
    Other columns are ignored; an empty table gives no rows.

    The known licences are a list on the driver, so their digests, two at most for each, are sent to
    every task up to ``MOST_SENT`` licences. Lines are then looked up where they are read, however
    often one occurs.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text != ''")
    known = known or licence_texts.known()
    licences = known_licences(docs.sparkSession, known)
    if len(known) <= MOST_SENT:
        licences = F.broadcast(licences)
    whole = docs.select("doc_id", F.lit("document").alias("scope"),
                        F.regexp_replace("text", COPYRIGHT_LINE, "").alias("part"))
    lines = (docs.where(F.contains("text", F.lit("\n")))
             .select("doc_id", F.lit("line").alias("scope"), F.explode(F.split("text", "\n")).alias("part")))
    return (whole.union(lines).where(F.col("part").rlike(r"[\p{L}\p{N}]"))
            .select("doc_id", "scope", digest(F.col("part")).alias("digest"))
            .join(licences, "digest").groupBy("doc_id", "licence", "scope").agg(F.count("*").alias("n_found")))
