"""Finding benchmark items inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units of measure turn into typed placeholders and
punctuation around words is dropped. Windows of template words that a document shares with a
benchmark item are joined by hash; windows count when they fill the placeholders like most others
on their alignment: equal values of the item stand for equal values of the document. A word put in or
left out moves all that follows to another alignment, so nearby alignments count together.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import hashing, tasks

WINDOW_WORDS = 8
LEAST_LITERALS = 4
LEAST_SHARE = 0.5
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hours hour days day weeks "
         "week months month years year minutes seconds meters metres miles kilometers kilometres "
         "grams kilograms pounds dollars euros cents percent degrees").split()
NUMBER, NAME, UNIT = 1, 2, 3
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[list(b".!?:;")] = True

_units = np.sort(hashing.word_hashes([" ".join(UNITS).encode()])[0])


def templates(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, word hash and placeholder kind (0: none) of every word, and the number
    of words per text. A name is a capitalised word that does not start a sentence or line;
    a unit counts only after a number."""
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    data, starts, ends, counts = hashing.word_spans(texts)
    lines = raw == 10
    first = np.zeros(len(starts), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    if len(starts):
        first[1:] |= SENTENCE_END[raw[ends[:-1] - 1]] | lines[starts[1:] - 1]
    for _ in range(2):  # drop up to two marks on each side, never a whole word
        starts = starts + (PUNCTUATION[data[starts]] & (ends - starts > 1))
        ends = ends - (PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
    words = hashing.span_hashes(hashing.prefix_sums(data), starts, ends)
    digits = np.append(0, np.cumsum((data >= 48) & (data <= 57), dtype=np.int32))
    marks = np.append(0, np.cumsum(PUNCTUATION[data], dtype=np.int32))
    figures = digits[ends] - digits[starts]
    number = (figures > 0) & (figures + marks[ends] - marks[starts] == ends - starts)
    lead, after = raw[starts], raw[np.minimum(starts + 1, len(raw) - 1)]
    capital = ((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    kinds = np.where(number, NUMBER, np.where(capital & ~first, NAME, 0)).astype(np.uint8)
    if len(words) > 1:
        at = np.flatnonzero(number[:-1]) + 1
        near = _units[np.minimum(np.searchsorted(_units, words[at]), len(_units) - 1)] == words[at]
        kinds[at[near & (kinds[at] == 0)]] = UNIT
    return np.where(kinds > 0, kinds.astype(np.uint64), words), words, kinds, counts


def _verbatim(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of ``size`` words as they stand, apart from case and marks around them."""
    return hashing.mix(hashing.run_hashes(words, size) + np.uint64(size)).view(np.int64)


def _windows(size: int, literals: int, wanted: tasks.Members | None = None, spans: tuple[int, ...] = ()):
    """Windows of template words with enough literal ones, and what fills their placeholders.

    An item (``wanted`` is None) without such a window gives verbatim windows instead, which are as
    long as the item, up to ``size``; ``span`` is that length and 0 for templates. Documents are
    searched for the lengths ``spans``. A window of fewer than ``literals`` words says too little
    inside a text, so it only counts as the whole of a document.
    """
    def work(batch: pd.DataFrame):
        texts, ids = [hashing.utf8(t) for t in batch["text"]], batch["id"].to_numpy()
        for lo, hi in hashing.chunks(texts):
            template, words, kinds, counts = templates(texts[lo:hi])
            ends = np.cumsum(counts)
            owner = np.repeat(np.arange(hi - lo), counts)

            def frame(runs, at, slots, span):
                doc = owner[at]
                return pd.DataFrame({"window": runs[at], "id": ids[lo:hi][doc], "at": at - (ends - counts)[doc],
                                     "slots": slots, "length": counts[doc], "span": span})

            runs = hashing.run_hashes(template, size).view(np.int64)
            held = np.append(0, np.cumsum(kinds > 0))
            good = np.zeros(0, bool)
            if len(runs):
                good = ((np.arange(len(runs)) + size <= ends[owner[:len(runs)]])
                        & (size - (held[size:] - held[:-size]) >= literals))
                if wanted is not None:
                    good &= wanted.test(runs)
            at = np.flatnonzero(good)
            if len(at):
                slots = [[int(words[j].view(np.int64)) for j in range(i, i + size) if kinds[j]] for i in at.tolist()]
                yield frame(runs, at, slots, 0)
            bare = np.bincount(owner[at], minlength=hi - lo) == 0
            for span in spans if wanted is not None else np.unique(np.minimum(counts[bare & (counts > 0)], size)).tolist():
                runs = _verbatim(words, span)
                doc = owner[:len(runs)]
                good = np.arange(len(runs)) + span <= ends[doc]
                if wanted is None:
                    good &= bare[doc] & (np.minimum(counts[doc], size) == span)
                else:
                    good &= wanted.test(runs)
                    if span < literals:
                        good &= counts[doc] == span
                at = np.flatnonzero(good)
                if len(at):
                    yield frame(runs, at, [[]] * len(at), span)
    return work


def _agreement(batch: pd.DataFrame):
    """For every window of an alignment, whether each item value in it stands for the document
    value that it stands for in most windows."""
    out = []
    for row in batch.itertuples(index=False):
        pairs = [set(zip(m["item_slots"], m["slots"])) for m in row.matches]
        votes = Counter(pair for own in pairs for pair in own)
        usual = dict(sorted(votes, key=lambda pair: (votes[pair], pair)))
        out += [(row.doc_id, row.item_id, row.length, row.shift, m["item_at"],
                 all(usual[value] == other for value, other in own)) for m, own in zip(row.matches, pairs)]
    yield pd.DataFrame(out, columns=["doc_id", "item_id", "length", "shift", "place", "consistent"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      size: int = WINDOW_WORDS, literals: int = LEAST_LITERALS,
                      share: float = LEAST_SHARE) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, matched (windows of the item found in
    the best place), windows (of the item), consistent (whether they are windows in which
    each placeholder value of the item stands for its usual value of the document) and leaked.

    An item has leaked when at least ``share`` of its windows are found consistently, on alignments
    that differ by less than the item's length. A window
    needs ``literals`` words that are no placeholders. Items without such a window, short ones among
    them, are only found word for word; those of fewer than ``literals`` words only where they are
    all that a document says. Missing texts, texts without words and rows without an id match
    nothing; rows that repeat an id are taken as parts of one text. Other columns are ignored; empty
    tables give no rows.
    """
    schema = "window bigint, id bigint, at bigint, slots array<bigint>, length bigint, span int"
    items = (benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
             .where("id is not null"))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    known = tasks.stored(tasks.map_batches(items, _windows(size, literals), schema), "item-windows")
    wanted = tasks.members(known.select("window"), known.count())
    spans = tuple(r["span"] for r in known.where("span > 0").select("span").distinct().collect())  # size at most
    found = tasks.map_batches(docs, _windows(size, literals, wanted, spans), schema)
    sizes = known.groupBy(F.col("id").alias("item_id")).agg(F.count("*").alias("windows"))
    aligned = (found.drop("length", "span")
               .join(known.select("window", F.col("id").alias("item_id"), F.col("at").alias("item_at"),
                                  F.col("slots").alias("item_slots"), "length"), "window")
               .groupBy(F.col("id").alias("doc_id"), "item_id", "length", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.collect_list(F.struct("item_at", "item_slots", "slots")).alias("matches")))
    windows = tasks.map_batches(aligned, _agreement, "doc_id bigint, item_id bigint, length bigint, shift bigint, "
                                                     "place bigint, consistent boolean")
    # Regions overlap by half, so alignments less than an item's length apart share one.
    region = F.floor(F.col("shift") / F.col("length"))
    best = (windows.withColumn("region", F.explode(F.array(region, region + 1)))
            .groupBy("doc_id", "item_id", "region", "consistent").agg(F.countDistinct("place").alias("matched"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("consistent", "matched")).alias("best")))
    return (best.join(sizes, "item_id")
            .select("doc_id", "item_id", "best.matched", "windows", "best.consistent",
                    (F.col("best.consistent") & (F.col("best.matched") >= share * F.col("windows")))
                    .alias("leaked")))


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            **options) -> DataFrame:
    """The documents in which no benchmark item has leaked, with all their columns."""
    leaked = (benchmark_matches(docs, benchmark, id_col, **options).where("leaked")
              .select(F.col("doc_id").alias("leaked_id")).distinct())
    leaked = tasks.stored(leaked, "leaked")
    return docs.join(leaked, docs[id_col] == leaked["leaked_id"], "left_anti")
