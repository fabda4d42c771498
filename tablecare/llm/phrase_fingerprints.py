"""Lempel-Ziv phrase fingerprints: similarity of texts as a compressor sees them.

A text is parsed into dictionary phrases, each one the shortest piece not met before. Texts
that share content share phrases, so the overlap of two phrase sets measures likeness much
like the size of their joint compression. The set is kept as its smallest hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import ordered, tasks

KEPT_HASHES = 128


def parse(text: str, seen: set[str], phrase: str = "") -> tuple[list[str], str]:
    """New phrases of ``text``, which continues the open ``phrase``, and the phrase left
    open at its end. ``seen`` is the dictionary and grows."""
    found = []
    for char in text:
        phrase += char
        if phrase not in seen:
            seen.add(phrase)
            found.append(phrase)
            phrase = ""
    return found, phrase


def hashes(phrases: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases))


def smallest(*parts: np.ndarray, keep: int = KEPT_HASHES) -> np.ndarray:
    """The ``keep`` smallest distinct hashes, ascending."""
    joined = np.concatenate(parts)
    if len(joined) > 2 * keep:
        joined = np.partition(joined, 2 * keep - 1)[:2 * keep]
    return np.unique(joined)[:keep]


def likeness(a: np.ndarray, b: np.ndarray, keep: int = KEPT_HASHES) -> float:
    """Estimated overlap of two phrase sets (shared over all phrases), 0 to 1: the share of
    the smallest hashes of their union that both have. Two empty sets are alike."""
    union = np.union1d(a, b)[:keep]
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def fingerprint(text: str | None) -> np.ndarray:
    """The fingerprint of one text; that of a missing or empty text is empty."""
    seen: set[str] = set()
    found, rest = parse(text or "", seen)
    return smallest(hashes(found + [rest] if rest else found))


def fingerprints(docs: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column as a string column."""
    schema = docs.withColumn(out, F.lit("").cast("string")).schema

    def work(batch: pd.DataFrame):
        batch[out] = [as_text(fingerprint(t)) for t in batch[text_col]]
        yield batch

    return tasks.map_batches(docs, work, schema)


class _Document:
    """A parsed document that can be parsed again with another second half."""

    def __init__(self, doc_id: int, text: str):
        self.id, self.text = doc_id, text
        self.half = len(text) // 2
        self.seen: set[str] = set()
        first, self.open = parse(text[:len(text) - self.half], self.seen)
        second, rest = parse(text[len(text) - self.half:], self.seen, self.open)
        self.seen.difference_update(second)
        self.first = hashes(first)
        self.all = smallest(self.first, hashes(second + [rest] if rest else second))

    def edited(self, other: str) -> tuple[str, np.ndarray]:
        """The text whose second half is replaced from the start of ``other``."""
        tail = other[:self.half]
        found, rest = parse(tail, self.seen, self.open)
        return (self.text[:len(self.text) - self.half] + tail,
                smallest(self.first, hashes(found + [rest] if rest else found)))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and an edited copy whose second half (rounded down) is
    replaced by as much of the start of the next document in id order; after the last
    document comes the first.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (likeness to the edited text and to the next document). A missing text counts
    as empty. Rows without an id come first, rows that repeat an id follow each other in a
    fixed order. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    bounds = ordered.range_bounds(docs.select("id"))
    placed = docs.withColumn("part", ordered.range_of(F.col("id"), bounds))
    firsts = {r["part"]: r["id"] for r in
              placed.groupBy("part").agg(F.min("id").alias("id")).toLocalIterator()}
    # The first document of each range also closes the range before it.
    full = sorted(firsts)
    before = F.create_map(*[F.lit(x) for i, part in enumerate(full) for x in (part, full[i - 1])]) \
        if full else F.lit(None)
    rows = placed.withColumn("closes", F.lit(False))
    if full:
        rows = rows.union(placed.where(F.col("id").isin(list(firsts.values())))
                          .select("id", "text", before[F.col("part")].alias("part"), F.lit(True)))
    rows = ordered.in_order(rows.withColumn("tie", F.xxhash64("text")), bounds, "closes", "id", "tie")

    def run(batches):
        last, closed = None, False
        for batch in batches:
            out = []
            for doc_id, text, part, closes in zip(batch["id"], batch["text"], batch["part"], batch["closes"]):
                if last is not None and not closed:
                    doc = _Document(doc_id, text)
                    out.append(row(last, doc))
                    last = doc
                elif not closes:
                    last = _Document(doc_id, text)
                closed = closes
            yield pd.DataFrame(out, columns=names)

    def row(doc: _Document, following: _Document) -> tuple:
        text, edited = doc.edited(following.text)
        return (None if doc.id == -(1 << 63) else doc.id, len(doc.text),
                hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest(),
                as_text(doc.all), as_text(edited), likeness(doc.all, edited),
                likeness(doc.all, following.all))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    return rows.mapInPandas(run, "doc_id bigint, n_chars bigint, edited_sha256 string, "
                            "fingerprint string, edited_fingerprint string, near_edited double, "
                            "near_next double")
