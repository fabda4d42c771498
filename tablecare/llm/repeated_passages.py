"""Removing passages that occur more than once anywhere in a corpus.

A byte is removed when a string of ``length`` bytes (200 by default) that covers it also
starts at another place. Comparing all strings of that length would mean as many sort keys as
the corpus has bytes, so each string is filed under one anchor: the place in its middle with
the smallest hash. Equal strings have equal anchors, hence only strings around anchors with
repeated surroundings can repeat, and one anchor stands for about fifty strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import hashing, tasks

LENGTH = 200
GRAM = 16
LARGE_GROUP = 20_000


class Layout:
    """Where anchors may lie inside a string of ``length`` bytes, and how much of their
    surroundings every string filed under them contains."""

    def __init__(self, length: int):
        self.length = length
        self.window = 1 << max(0, ((length - GRAM) * 2 // 5).bit_length() - 1)
        self.before = (length - GRAM - self.window) // 2
        self.after = length - self.before - self.window + 1


def anchors(texts: list[bytes], layout: Layout) -> dict[str, np.ndarray]:
    """Anchors of all strings of the texts: the text's number, the hash of the anchor's
    surroundings, first and last start of its strings in the text, and the hash of all that
    its strings cover. Strings never cross texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.cumsum(sizes) - sizes
    none = {k: np.empty(0, np.int64) for k in ("doc", "context", "first", "last", "cover")}
    if len(data) < layout.length:
        return none
    sums = hashing.prefix_sums(data)
    places = np.arange(len(data) - GRAM + 1)
    least = hashing.span_hashes(sums, places, places + GRAM)
    least &= np.uint64(0xFFFFFFFF00000000)
    least |= places.astype(np.uint64)  # ties go to the first place
    step = 1
    while step < layout.window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    room = np.zeros(len(data) + 1, np.int32)
    long = sizes >= layout.length
    np.add.at(room, firsts[long], 1)
    np.add.at(room, firsts[long] + sizes[long] - layout.length + 1, -1)
    starts = np.flatnonzero(np.cumsum(room[:-1]) > 0)
    if not len(starts):
        return none
    anchor = (least[starts + layout.before] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)]))
    first, last, anchor = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new]
    doc = np.searchsorted(firsts, first, "right") - 1
    cover = hashing.span_hashes(sums, first, last + layout.length) + (anchor - first).astype(np.uint64)
    return {"doc": doc, "first": first - firsts[doc], "last": last - firsts[doc],
            "context": hashing.span_hashes(sums, anchor - layout.before, anchor + layout.after).view(np.int64),
            "cover": hashing.mix(cover).view(np.int64)}


def _contexts(layout: Layout):
    def work(batch: pd.DataFrame):
        texts = [hashing.utf8(t) for t in batch["text"]]
        for lo, hi in hashing.chunks(texts):
            yield pd.DataFrame({"context": anchors(texts[lo:hi], layout)["context"]})
    return work


def _repeated_anchors(layout: Layout, repeated: tasks.Members):
    def work(batch: pd.DataFrame):
        texts, keys = [hashing.utf8(t) for t in batch["text"]], batch["key"].to_numpy()
        for lo, hi in hashing.chunks(texts):
            found = pd.DataFrame(anchors(texts[lo:hi], layout))
            found = found[repeated.test(found["context"].to_numpy())]
            found["key"] = keys[lo:hi][found["doc"]]
            yield found[["context", "cover", "key", "first", "last"]]
    return work


def _pieces(layout: Layout, wanted: tasks.Members):
    """The text around wanted anchors; what passes by chance does no harm."""
    def work(batch: pd.DataFrame):
        texts, keys = [hashing.utf8(t) for t in batch["text"]], batch["key"].to_numpy()
        for lo, hi in hashing.chunks(texts):
            found = pd.DataFrame(anchors(texts[lo:hi], layout))
            found["key"] = keys[lo:hi][found["doc"]]
            found = found[wanted.test((found["cover"] ^ found["key"] ^ found["first"]).to_numpy())]
            found["piece"] = [texts[lo + d][a:b + layout.length] for d, a, b in
                              zip(found["doc"], found["first"], found["last"])]
            yield found[["context", "cover", "key", "first", "piece"]]
    return work


def _windows(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row number and start in its piece of every string in the pieces."""
    sizes = np.fromiter(map(len, rows["piece"]), np.int64, len(rows))
    firsts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = firsts[row] + offset
    sums = hashing.prefix_sums(np.frombuffer(b"".join(rows["piece"]), np.uint8))
    return hashing.span_hashes(sums, at, at + length), row, offset


def _matches(length: int):
    """Spans of repeated strings among the pieces of each context, in sorted partitions."""
    def spans(rows: pd.DataFrame):
        if len(rows) < 2:
            return
        value, row, offset = _windows(rows, length)
        order = np.argsort(value, kind="stable")
        same = value[order][1:] == value[order][:-1]
        hit = np.zeros(len(value), bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        hit = np.flatnonzero(hit)
        if len(hit):
            cut = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)])
            lo, hi = hit[cut], hit[np.append(np.flatnonzero(cut)[1:], len(hit)) - 1]
            start = rows["first"].to_numpy()[row[lo]]
            yield pd.DataFrame({"key": rows["key"].to_numpy()[row[lo]], "lo": start + offset[lo],
                                "hi": start + offset[hi] + length})

    def run(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rest["context"] == rest["context"].iloc[-1]
            done, rest = rest[~last], rest[last]
            for lo in _context_cuts(done["context"].to_numpy()):
                yield from spans(done.iloc[lo[0]:lo[1]])
        if rest is not None:
            yield from spans(rest)
    return run


def _context_cuts(context: np.ndarray, rows: int = 2000) -> list[tuple[int, int]]:
    """Ranges of about ``rows`` rows that keep the rows of a context together."""
    if not len(context):
        return []
    ends = np.append(np.flatnonzero(context[1:] != context[:-1]) + 1, len(context))
    cuts = ends[np.searchsorted(ends, np.arange(rows, len(context), rows))]
    cuts = np.unique(np.concatenate([[0], cuts, [len(context)]]))
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _split_matches(pieces: DataFrame, length: int) -> DataFrame:
    """The same spans for contexts with very many pieces: every string is a row and Spark
    counts them, so no task holds a whole group."""
    def run(batches):
        for batch in batches:
            for lo in range(0, len(batch), 2000):
                rows = batch.iloc[lo:lo + 2000]
                value, row, offset = _windows(rows, length)
                yield pd.DataFrame({"value": value.view(np.int64), "key": rows["key"].to_numpy()[row],
                                    "lo": rows["first"].to_numpy()[row] + offset})

    strings = tasks.stored(pieces.select("key", "first", "piece").mapInPandas(
        run, "value bigint, key bigint, lo bigint"), "strings")
    twice = strings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    return strings.join(twice, "value").select("key", "lo", (F.col("lo") + length).alias("hi"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, large_group: int = LARGE_GROUP) -> DataFrame:
    """Byte spans (key, lo, hi) of ``docs`` (key, text) covered by repeated strings; spans may
    overlap. ``key`` must tell different texts apart; rows with equal key and text count as
    separate places."""
    layout = Layout(length)
    contexts = tasks.map_batches(docs.select("text"), _contexts(layout), "context bigint")
    repeated = tasks.stored(contexts.groupBy("context").agg(F.count("*").alias("n"))
                            .where("n > 1").select("context"), "contexts")
    found = tasks.stored(tasks.map_batches(
        docs, _repeated_anchors(layout, tasks.members(repeated, repeated.count())),
        "context bigint, cover bigint, key bigint, first bigint, last bigint"), "anchors")
    # Anchors whose strings all repeat together, and one place for each different surrounding.
    covers = tasks.stored(found.groupBy("context", "cover").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("place")), "covers")
    whole = (found.join(covers.where("n > 1").select("context", "cover"), ["context", "cover"], "left_semi")
             .select("key", F.col("first").alias("lo"), (F.col("last") + length).alias("hi")))
    several = covers.groupBy("context").agg(F.count("*").alias("covers")).where("covers > 1")
    compared = tasks.stored(
        covers.join(several, "context").select(
            "context", "covers", F.col("cover").bitwiseXOR(F.col("place.key"))
            .bitwiseXOR(F.col("place.first")).alias("mark")), "compared")
    marks = compared.select("mark")
    pieces = tasks.map_batches(docs, _pieces(layout, tasks.members(marks, marks.count())),
                               "context bigint, cover bigint, key bigint, first bigint, piece binary")
    large = compared.where(F.col("covers") > large_group).select("context").distinct()
    if large.isEmpty():
        small, spans = pieces, whole
    else:
        pieces = tasks.stored(pieces, "pieces")
        small = pieces.join(large, "context", "left_anti")
        spans = whole.union(_split_matches(pieces.join(large, "context", "left_semi"), length))
    matched = (small.repartition("context").sortWithinPartitions("context")
               .mapInPandas(_matches(length), "key bigint, lo bigint, hi bigint"))
    return spans.union(matched)


def merge(spans: np.ndarray) -> np.ndarray:
    """Sorted maximal runs of overlapping or touching (lo, hi) rows."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH, large_group: int = LARGE_GROUP,
                             with_text: bool = True) -> DataFrame:
    """Remove from every document each byte covered by a repeated string of ``length`` bytes.

    Texts are UTF-8 bytes; matches never cross documents and are judged on the input, not on
    what is left. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and, if asked for, the kept bytes. A missing text counts as empty; rows
    without an id or with a repeated id are documents of their own. Other columns are
    ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("id", "text"))
    spans = (repeated_spans(docs.select("key", "text"), length, large_group)
             .groupBy("key").agg(F.collect_list("lo").alias("lo"), F.collect_list("hi").alias("hi")))

    def cut(batch: pd.DataFrame):
        out = []
        for doc_id, text, lo, hi in zip(batch["id"], batch["text"], batch["lo"], batch["hi"]):
            data, runs = hashing.utf8(text), []
            kept = data
            if lo is not None:
                runs = merge(np.column_stack([lo, hi])).tolist()
                ends = [0] + [b for _, b in runs]
                kept = b"".join(data[a:b] for a, b in zip(ends, [a for a, _ in runs] + [len(data)]))
            out.append((None if pd.isna(doc_id) else int(doc_id), len(data), len(data) - len(kept),
                        len(runs), hashlib.sha256(kept).hexdigest()) + ((kept,) if with_text else ()))
        yield pd.DataFrame(out, columns=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    return tasks.map_batches(docs.join(spans, "key", "left"), cut,
                             "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                             "kept_sha256 string" + ", kept binary" * with_text)
