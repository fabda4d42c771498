"""Finding stretches of a text that repeat one phrase over and over.

A run is a stretch of words in which every word equals the one ``period`` words on. Its last two
rounds are a square (one phrase twice) that the next word breaks. Such squares are read off the
suffix array: the suffixes of an interval share their first ``depth`` words, so two of them that
start ``depth`` words apart form a square, and it is broken when they lie in different children of
the interval. Of the two children at each split only the smaller one is walked. Turning a square to
the left while the word before it fits gives the whole run.

Documents are handled in blocks of about a megabyte with array operations over the whole block; a
suffix never shares an interval with one of another document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecare.llm import hashing, tasks

MIN_WORDS = 12
RESULT = "doc_id {}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def suffix_ranks(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and for each power of two a rank per position, equal exactly where
    that many keys are equal. The last ranks are all different: places in the suffix order.

    ``ends`` has the end of each position's document; keys of different documents differ.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    places = np.arange(n)
    head = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    slots, first, found = places, places, order
    rank, levels, size = np.full(n + 1, -1, np.int32), [], 1
    while True:
        first = slots[np.maximum.accumulate(np.where(head, places[:len(slots)], 0))]
        rank[found] = first
        levels.append(rank.copy())
        shared = ~(head & np.append(head[1:], True))
        slots, first, found = slots[shared], first[shared], found[shared]
        if not len(slots):
            return order, levels
        after = found + size
        second = np.where(after < ends[found], rank[np.minimum(after, n)], -1)
        pair = first * np.int64(n + 1) + second + 1
        by = np.argsort(pair, kind="stable")
        found, pair = found[by], pair[by]
        order[slots] = found
        head = np.append(True, pair[1:] != pair[:-1])
        size *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the one before it in the order."""
    lcp = np.zeros(len(order), np.int64)
    equal, at = [], np.arange(1, len(order))
    for rank in levels:
        at = at[rank[order[at - 1]] == rank[order[at]]]
        if not len(at):
            break
        equal.append(at)
    for k in range(len(equal) - 1, -1, -1):
        at, rank = equal[k], levels[k]
        same = rank[order[at - 1] + lcp[at]] == rank[order[at] + lcp[at]]
        lcp[at[same]] += 1 << k
    return lcp


def nearest_smaller(values: np.ndarray, step: int, equal: bool) -> np.ndarray:
    """For every place with a value above 0 the nearest one in the direction of ``step`` with a
    smaller value (or an equal one). Both ends must hold 0."""
    to = np.arange(len(values)) + step
    left = np.flatnonzero(values)
    while True:
        there = values[to[left]]
        left = left[there > values[left] if equal else there >= values[left]]
        if not len(left):
            return to
        to[left] = to[to[left]]


def broken_squares(order: np.ndarray, place: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and phrase length of every square whose next word breaks it."""
    bounds = np.concatenate([lcp, [0]])
    bounds[0] = 0
    low, high = nearest_smaller(bounds, -1, False), nearest_smaller(bounds, 1, True)
    split = np.flatnonzero(bounds)
    low, high, depth = low[split], high[split], bounds[split]
    left = split - low <= high - split
    start, size = np.where(left, low, split), np.where(left, split - low, high - split)
    other, until = np.where(left, split, low), np.where(left, high, split)
    which = np.repeat(np.arange(len(split)), size)
    suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + start[which]]
    starts, phrases = [], []
    for sign in (1, -1):
        beside = suffix + sign * depth[which]
        inside = np.flatnonzero((beside >= 0) & (beside < len(order)))
        at, k = place[beside[inside]], which[inside]
        inside = inside[(at >= other[k]) & (at < until[k])]
        starts.append(np.minimum(suffix[inside], beside[inside]))
        phrases.append(depth[which[inside]])
    return np.concatenate(starts), np.concatenate(phrases)


def periodic_runs(ids: np.ndarray, counts: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, end and period of all runs of at least ``min_words`` words and two periods in the
    joined documents, as an array of three columns in the order of start and period.

    ``ids`` numbers the words from 0, ``counts`` has the words of each document."""
    if not len(ids):
        return np.empty((0, 3), np.int64)
    ends = np.repeat(np.cumsum(counts), counts)
    order, levels = suffix_ranks(ends * np.int64(ids.max() + 1) + ids, ends)
    start, period = broken_squares(order, levels[-1], common_prefixes(order, levels))
    end = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):
        before = start - (1 << k)
        fits = before >= 0
        fits[fits] = levels[k][before[fits]] == levels[k][before[fits] + period[fits]]
        start = np.where(fits, before, start)
    runs = np.stack([start, end, period], 1)[end - start >= min_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A phrase that is itself a repetition gives the same run again with a longer period.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes], min_words: int) -> tuple[list[list[dict]], list[str]]:
    split = [t.split() for t in texts]  # bytes split at the six ASCII spaces only
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = np.empty(counts.sum(), object)
    words[:] = [w for ws in split for w in ws]
    runs = periodic_runs(pd.factorize(words)[0], counts, min_words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    lasts = np.cumsum(counts)
    firsts = lasts - counts
    doc = np.searchsorted(lasts, runs[:, 0], "right")
    found = [[] for _ in texts]
    for d, (start, end, period) in zip(doc.tolist(), runs.tolist()):
        found[d].append({"start": start - int(firsts[d]), "length": end - start, "period": period})
    kept = [b" ".join(words[a:b][keep[a:b]] if found[d] else split[d]).decode("utf-8", "surrogatepass")
            for d, (a, b) in enumerate(zip(firsts.tolist(), lasts.tolist()))]
    return found, kept


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document's runs of at least ``min_words`` words and two periods, with their start
    (word number from 0), length and smallest period, and its text without the repetitions: only
    the first round of each run stays, and words are joined by single spaces.

    Words are what lies between ASCII white space and compare exactly. Runs may overlap. A missing
    or blank text has no runs and collapses to an empty one. Repeated rows are handled each on its
    own, an empty table gives no rows, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = docs.selectExpr("doc_id", "cast(text as binary) as text")
    schema = RESULT.format(rows.schema["doc_id"].dataType.simpleString())

    def work(batch: pa.RecordBatch):
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        for lo, hi in hashing.chunks(texts):
            runs, kept = _collapse(texts[lo:hi], min_words)
            yield batch.column("doc_id").slice(lo, hi - lo), runs, kept

    return tasks.map_arrow(rows, work, schema)
