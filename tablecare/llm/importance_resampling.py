"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are estimated, one of the target text (labelled
good) and one of all raw text. A document's weight is the ratio of its probabilities under
both. Drawing documents without replacement in proportion to their weights equals adding
Gumbel noise to the log weights and keeping the top k.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import hashing, tasks
from tablecare.operators.quantiles import neighbours_at

BUCKETS = 1 << 18  # for words, and as many for pairs
LEVELS = 16
FEATURES = 2 * BUCKETS + LEVELS
PRIOR_COUNT = 2.0
# A feature counts only if its count lies this many standard errors from the expected one.
LEAST_ERRORS = 1.5
SEED = 17
# From so many good labels on, every fifth is kept from the model to find the cut: documents
# that the model was fitted on weigh more than others like them.
LEAST_TO_HOLD_OUT, FOLDS = 50, 5
# The target model is fitted on at most so many labelled documents, those with the smallest hashes.
MOST_TARGETS = 100_000


def buckets_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of texts, and the text that each occurrence belongs to.

    They are the words and runs of marks, the pairs of neighbours, and for each text one level that says how many of
    its neighbouring pairs are repeats, which tells running text from lists and loops.
    """
    words, counts = hashing.piece_hashes(texts)
    doc = np.repeat(np.arange(len(texts)), counts)
    inside = doc[1:] == doc[:-1]
    pairs, own = hashing.run_hashes(words, 2)[inside], doc[1:][inside]
    by_text = own.astype(np.uint64) * np.uint64(hashing.BASE) + pairs
    distinct = np.bincount(own[np.unique(by_text, return_index=True)[1]], minlength=len(texts))
    level = (LEVELS - 1) * (1 - distinct / np.maximum(np.bincount(own, minlength=len(texts)), 1))
    level[counts < 2] = 0
    return (np.concatenate([(words % np.uint64(BUCKETS)).astype(np.int64),
                            (pairs % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS,
                            level.astype(np.int64) + 2 * BUCKETS]),
            np.concatenate([doc, own, np.arange(len(texts))]))


def _count(targets: np.ndarray):
    """Number of texts, all and target ones, that hold each feature. A text that repeats a word
    says no more about it than any other. ``targets`` are sorted ids."""
    def work(batches):
        totals = np.zeros((2, FEATURES))
        for batch in batches:
            texts, ids = [hashing.utf8(t) for t in batch["text"]], batch["id"].fillna(-1).to_numpy()
            good = (targets[np.searchsorted(targets, ids).clip(max=len(targets) - 1)] == ids).astype(float) \
                if len(targets) else np.zeros(len(ids))
            for lo, hi in hashing.chunks(texts):
                gram, doc = buckets_of(texts[lo:hi])
                each = np.unique(doc * FEATURES + gram)
                doc, gram = np.divmod(each, FEATURES)
                np.add.at(totals[0], gram, 1.0)
                np.add.at(totals[1], gram, good[lo:hi][doc])
        at = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": at, "raw": totals[0, at], "good": totals[1, at]})
    return work


def fit(docs: DataFrame, targets: DataFrame, most: int = MOST_TARGETS) -> np.ndarray:
    """Log ratio of target to raw probability for every bucket of words or pairs.

    ``docs`` (id, text) gives the raw model, those whose id is in ``targets`` (id) the target
    model; of more than ``most`` ids, those with the smallest hashes count. The ids go to the tasks,
    so texts stay where they are. Each ratio is drawn towards one by ``PRIOR_COUNT`` expected
    occurrences, and is one where the two models don't differ clearly. What reaches the driver is one
    row per bucket.
    """
    chosen = targets.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most)
    ids = np.sort(np.array([row["id"] for row in chosen.collect()], np.int64))
    counts = (tasks.map_stream(docs.select("id", "text"), _count(ids), "bucket int, raw double, good double")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")))
    table = np.zeros((2, FEATURES))
    for row in counts.toLocalIterator():
        table[:, row["bucket"]] = row["raw"], row["good"]
    ratio = np.zeros(FEATURES)
    for part in (slice(0, BUCKETS), slice(BUCKETS, 2 * BUCKETS), slice(2 * BUCKETS, None)):
        raw, good = table[:, part]
        expected = raw * (good.sum() / max(raw.sum(), 1))
        log_ratio = np.log((good + PRIOR_COUNT) / (expected + PRIOR_COUNT))
        clear = np.abs(good - expected) >= LEAST_ERRORS * np.sqrt(expected + 1)
        ratio[part] = np.where(clear, log_ratio, 0.0)
    return ratio


def log_weights(texts: list[bytes], ratio: np.ndarray) -> np.ndarray:
    out = np.zeros(len(texts))
    for lo, hi in hashing.chunks(texts):
        gram, doc = buckets_of(texts[lo:hi])
        out[lo:hi] = np.bincount(doc, ratio[gram], hi - lo)
    return out


def gumbel(ids: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Gumbel noise that depends only on the id, so a retried task draws the same."""
    mixed = hashing.mix(ids.astype(np.int64).view(np.uint64) * np.uint64(hashing.BASE) + np.uint64(seed))
    return -np.log(-np.log(((mixed >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)))


def _score(ratio: np.ndarray, seed: int):
    def work(batch: pd.DataFrame):
        weight = log_weights([hashing.utf8(t) for t in batch["text"]], ratio)
        batch["log_weight"] = weight
        batch["draw"] = weight + gumbel(batch["id"].fillna(0).to_numpy(), seed)
        yield batch.drop(columns="text")
    return work


def count_like_good(scored: DataFrame, known: DataFrame) -> int:
    """How many documents weigh more than the cut that best separates good from other labelled
    ones (id, good). Both groups count alike, so it doesn't matter how many of each are labelled."""
    level = 100 * F.asinh("log_weight")  # some thousand steps whatever the weights
    rows = (scored.join(known, "id").groupBy(F.round(level).alias("level"))
            .agg(F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("n")).orderBy("level").collect())
    levels, good, n = (np.array([row[c] for row in rows], float) for c in ("level", "good", "n"))
    other = n - good
    if not other.sum():
        return scored.count()
    if not good.sum():
        return 0
    gain = np.append(0, np.cumsum(other / other.sum() - good / good.sum()))
    at = int(gain.argmax())
    edges = np.concatenate([[-np.inf], (levels[1:] + levels[:-1]) / 2, [np.inf]])
    return scored.where(level >= float(edges[at])).count()


def _fit_and_score(docs: DataFrame, labels: DataFrame, keep_share: float | None, seed: int):
    """The feature ratios, all scores (id, log_weight, draw) and the smallest selected draw."""
    known = labels.select(F.col("doc_id").cast("long").alias("id"), "quality", "toxic").dropna()
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    known = known.select("id", good.alias("good"))
    targets, judged = known.where("good"), known
    if keep_share is None and targets.count() >= LEAST_TO_HOLD_OUT:
        held_out = F.pmod(F.xxhash64("id"), F.lit(FOLDS)) == 0
        targets, judged = targets.where(~held_out), known.where(~F.col("good") | held_out)
    ratio = fit(docs, targets.select("id"))
    scored = tasks.stored(tasks.map_batches(docs, _score(ratio, seed), "id bigint, log_weight double, draw double"),
                          "log-weights")
    total = scored.count()
    if not total:
        return ratio, scored, 0.0
    k = count_like_good(scored, judged) if keep_share is None else round(keep_share * total)
    least = neighbours_at(scored.select("draw"), total - max(1, k))[0] if k < total else float("-inf")
    return ratio, scored, least


def select_documents(docs: DataFrame, labels: DataFrame, keep_share: float | None = None,
                     id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, log_weight, draw (log weight with noise) and selected.

    The target text are documents labelled of good quality and not toxic. The k documents
    with the largest draws are selected, where k is ``keep_share`` of all rows, or by default
    the number of documents that weigh more than the cut between good and other labelled ones. From
    ``LEAST_TO_HOLD_OUT`` good labels on, a fifth of them is kept from the model to find the cut. A
    missing or empty text has a weight of about one; ties at the last place are all selected; labels
    with missing values are left out. Without any label everything is selected. Every row gives a row,
    also with a repeated id; an empty table gives none. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    _, scored, least = _fit_and_score(docs, labels, keep_share, seed)
    return scored.select(F.col("id").alias("doc_id"), "log_weight", "draw",
                         (F.col("draw") >= least).alias("selected"))


def selected_documents(docs: DataFrame, labels: DataFrame, keep_share: float | None = None,
                       id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`select_documents` selects, with all their columns. Each
    task scores its rows again, so texts are not moved."""
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ratio, _, least = _fit_and_score(plain, labels, keep_share, seed)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(id_col).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
        weights = log_weights([hashing.utf8(t) for t in batch.column(text_col).to_pylist()], ratio)
        return batch.filter(pa.array(weights + gumbel(ids, seed) >= least))

    return tasks.map_rows(docs, work)
