"""A hashed maximum-entropy language model with a class-factored softmax.

A token's probability has four factors: its class given the words before it, its subclass within
the class and its leaf within the subclass given the same words, and its share of the leaf. Frequent
words have leaves of their own, as many as the vocabulary holds up to ``OWN``; all others share
leaves by their ending. Each choice is predicted by a softmax over hashed features of the real words
before: the last one (word pairs), the last two, and the last but one alone (a pair that skips a
word).

Each update reads a part of the training texts, and together the updates read every text once.
Tasks send the rows of the weight table that they touched; Spark sums them by row.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import hashing, tasks

WIDTH = 16  # classes, subclasses in each class, and leaves in each subclass
LEAVES = WIDTH ** 3
ENDINGS = 512  # leaves shared by words with the same ending
OWN = LEAVES - ENDINGS - 1  # leaf 0 is the end of a text, then words with a leaf of their own
BIASES = 1 + WIDTH + WIDTH ** 2  # first rows of the weight table, one for each choice
LEAST_ROWS, MOST_ROWS = 1 << 12, 1 << 19  # hashed rows; the largest table takes 32 MB
BYTES_PER_ROW = 1 << 13  # training text for each hashed row
UPDATES, STEP, PRIOR = 4, 0.5, 2.0
HELD_OUT_FOLDS, HELD_OUT = 5, 1
GROUP_BYTES = 16 << 20
PIECE_BYTES = 1 << 20  # texts handled at once; counts add up in this order, so it touches their last digits
BLOCK = 1 << 13  # tokens scored at once, few enough for the processor's cache
NEIGHBOURS = 16  # rows of the weight table whose counts travel in one record


def held_out(doc_id) -> bool:
    """Whether a document is kept out of training, by the checksum of its id as text."""
    return not pd.isna(doc_id) and zlib.crc32(str(int(doc_id)).encode()) % HELD_OUT_FOLDS == HELD_OUT


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, leaf by ending (before frequent words get their own), words per text."""
    data, starts, ends, counts = hashing.word_spans(texts)
    words = hashing.span_hashes(hashing.prefix_sums(data), starts, ends)
    size = len(data)
    tail = data[ends - 1].astype(np.uint32) * np.uint32(31) + np.where(
        ends - starts > 1, data[(ends - 2) % size], 0) * np.uint32(7)
    beyond_ascii = np.append(0, np.cumsum(data > 127, dtype=np.int64))
    foreign = beyond_ascii[ends] > beyond_ascii[starts]
    half = ENDINGS // 2
    return words, OWN + 1 + (tail % half + half * foreign).astype(np.int64), counts


def sequences(words: np.ndarray, leaves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token, ends included, its leaf and the hashes of its three contexts: the word
    before, the two words before, and the second word before alone. Before a text stand ends."""
    ends = np.cumsum(counts + 1) - 1
    size = int(ends[-1]) + 1 if len(ends) else 0
    inside = np.ones(size, bool)
    inside[ends] = False
    leaf, word = np.zeros(size, np.int64), np.zeros(size, np.uint64)
    leaf[inside], word[inside] = leaves, words
    last, second = np.zeros_like(word), np.zeros_like(word)
    last[1:], second[2:] = word[:-1], word[:-2]
    starts = ends - counts
    second[starts] = 0
    second[starts[counts > 0] + 1] = 0
    salt = np.uint64(hashing.BASE)
    return leaf, np.stack([last + salt, hashing.mix(last * salt + second), second * salt])


def choices(leaf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The three choices that lead to each leaf: the number of the choice and its outcome."""
    subclass = leaf // WIDTH
    group = subclass // WIDTH
    return [(np.zeros_like(leaf), group), (1 + group, subclass % WIDTH), (1 + WIDTH + subclass, leaf % WIDTH)]


def table_rows(contexts: np.ndarray, choice: np.ndarray, size: int) -> np.ndarray:
    """Rows of the weight table for each token's choice: its bias, then its hashed features."""
    kind = choice.astype(np.uint64)
    hashed = hashing.mix(contexts + kind * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(size - BIASES)
    return np.concatenate([kind[None], hashed + np.uint64(BIASES)]).astype(np.int64)


def softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probability of each of the ``WIDTH`` outcomes for every token."""
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    np.minimum(scores, np.float32(60), out=scores)  # keeps the sum within the range of its type
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(WIDTH, np.float32))[:, None]
    return scores


def log_probabilities(weights: np.ndarray, leaf: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Log10 probability of every token's leaf."""
    out = np.zeros(len(leaf))
    for lo in range(0, len(leaf), BLOCK):
        for choice, outcome in choices(leaf[lo:lo + BLOCK]):
            found = softmax(weights, table_rows(contexts[:, lo:lo + BLOCK], choice, len(weights)))
            out[lo:lo + BLOCK] += np.log10(np.maximum(found[np.arange(len(outcome)), outcome], 1e-30))
    return out


def add_counts(seen: np.ndarray, expected: np.ndarray, weights: np.ndarray, leaf: np.ndarray,
               contexts: np.ndarray) -> None:
    """Add up, for every weight, how often its outcome occurred with its feature and how often the
    model expects that. Their difference is the gradient. The biases stay as they are.

    Expected numbers are added in pairs, as the two parts of complex numbers: half as many additions."""
    pairs, half = expected.reshape(-1).view(np.complex64), np.arange(WIDTH // 2)
    for lo in range(0, len(leaf), BLOCK):
        for choice, outcome in choices(leaf[lo:lo + BLOCK]):
            rows = table_rows(contexts[:, lo:lo + BLOCK], choice, len(weights))
            np.add.at(seen.reshape(-1), (rows[1:] * WIDTH + outcome).ravel(), np.float32(1))
            found = softmax(weights, rows).view(np.complex64).ravel()
            for row in rows[1:]:
                np.add.at(pairs, (row[:, None] * (WIDTH // 2) + half).ravel(), found)


def step(weights: np.ndarray, seen: np.ndarray, expected: np.ndarray) -> None:
    """Move every weight along its gradient, scaled by what the model expected: the logarithm of
    occurred to expected, both raised by a prior, which holds rare features back."""
    weights += np.float32(STEP) * np.log((seen + np.float32(PRIOR)) / (expected + np.float32(PRIOR)))


def _partition_words(batches):
    """Counts of every distinct word of a partition's training texts."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        texts = [hashing.utf8(t) for t, i in zip(batch["text"], batch["id"]) if not held_out(i)]
        for lo, hi in hashing.chunks(texts, PIECE_BYTES):
            words, kinds, _ = tokens(texts[lo:hi])
            value, first, n = np.unique(words.view(np.int64), return_index=True, return_counts=True)
            held.append(pd.DataFrame({"word": value, "kind": kinds[first], "n": n}))
        if len(held) > 16:
            held = [pd.concat(held).groupby("word", as_index=False).agg({"kind": "first", "n": "sum"})]
    if held:
        yield pd.concat(held).groupby("word", as_index=False).agg({"kind": "first", "n": "sum"})


def own_leaves(words: np.ndarray, leaves: np.ndarray, frequent: pd.Series) -> np.ndarray:
    """``leaves`` with those of frequent words put in (leaves by sorted word hash)."""
    if not len(frequent):
        return leaves
    value, own = frequent.index.to_numpy(), frequent.to_numpy()
    at = np.minimum(np.searchsorted(value, words.view(np.int64)), len(value) - 1)
    return np.where(value[at] == words.view(np.int64), own[at], leaves)


def first_weights(totals: np.ndarray, rows: int) -> np.ndarray:
    """A weight table whose biases give every leaf its share of the training tokens."""
    shares = totals + 0.5 * (np.arange(LEAVES) > OWN)  # unseen words fall on the leaves by ending
    leaves = np.maximum(shares, 1e-9).reshape(-1, WIDTH)
    subclasses = leaves.sum(axis=1).reshape(-1, WIDTH)
    outcomes = np.concatenate([subclasses.sum(axis=1)[None], subclasses, leaves])
    weights = np.zeros((BIASES + rows, WIDTH), np.float32)
    weights[:BIASES] = np.log(outcomes / outcomes.sum(axis=1, keepdims=True))
    return weights


def packed(seen: np.ndarray, expected: np.ndarray) -> list[bytes]:
    """One record for each line of two tables of counts. First bytes stand together, then second ones and
    so on: numbers of occurrences are small, so most of their bytes are zeros in a row, which compress well."""
    both = np.hstack([seen.astype("<u4"), expected.astype("<f4").view("<u4")])
    return [line.tobytes() for line in both.view(np.uint8).reshape(len(both), -1, 4).transpose(0, 2, 1)]


def unpacked(records: list[bytes]) -> np.ndarray:
    """What :func:`packed` was given, the two lines of each record side by side."""
    planes = np.frombuffer(b"".join(records), np.uint8).reshape(len(records), 4, -1)
    both = np.ascontiguousarray(planes.transpose(0, 2, 1)).reshape(len(records), -1)
    seen, expected = np.hsplit(both, 2)
    return np.hstack([np.ascontiguousarray(seen).view("<u4").astype(float), np.ascontiguousarray(expected).view("<f4")])


def _partition_counts(weights: np.ndarray, frequent: pd.Series):
    """What :func:`add_counts` finds in a partition, for the rows of the table that it touched and
    their neighbours."""
    def run(batches):
        seen, expected = np.zeros_like(weights), np.zeros_like(weights)
        for batch in batches:
            texts = [hashing.utf8(t) for t in batch["text"]]
            for lo, hi in hashing.chunks(texts, PIECE_BYTES):
                words, leaves, counts = tokens(texts[lo:hi])
                add_counts(seen, expected, weights, *sequences(words, own_leaves(words, leaves, frequent), counts))
        seen, expected = (table[BIASES:].reshape(-1, NEIGHBOURS * WIDTH) for table in (seen, expected))
        touched = np.flatnonzero(expected.any(axis=1))
        for lo in range(0, len(touched), BLOCK // NEIGHBOURS):
            at = touched[lo:lo + BLOCK // NEIGHBOURS]
            yield pd.DataFrame({"place": at, "counts": packed(seen[at], expected[at])})
    return run


def _summed_counts(batches):
    """The sums of the counts of each place in the table, all places of a partition packed into one row."""
    places, sums = np.zeros(0, np.int64), np.zeros((0, 2 * NEIGHBOURS * WIDTH))
    for batch in batches:
        if len(batch):
            every = np.append(places, batch["place"])
            order = np.argsort(every, kind="stable")
            places, first = np.unique(every[order], return_index=True)
            sums = np.add.reduceat(np.concatenate([sums, unpacked(batch["counts"])])[order], first, axis=0)
    if len(places):
        yield pd.DataFrame({"places": [places.tobytes()], "counts": [sums.astype(np.float32).tobytes()]})


def train(docs: DataFrame, size: int, frequent: pd.Series, totals: np.ndarray, updates: int = UPDATES) -> np.ndarray:
    """The weight table learned from training texts (id, text) of ``size`` bytes in all.

    Each update reads its own share of the texts. The table grows with the texts up to
    ``MOST_ROWS``; only sums for its rows reach the driver. Tasks read at least four times as much
    text as their table takes, as long as every core has one.
    """
    rows = min(MOST_ROWS, max(LEAST_ROWS, 1 << math.ceil(math.log2(max(1, size / BYTES_PER_ROW)))))
    weights = first_weights(totals, rows)
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, size // updates // (8 * weights.nbytes))
    for turn in range(updates):
        share = docs.where(F.pmod(F.xxhash64("id", "text"), F.lit(updates)) == turn).select("text").coalesce(parts)
        counts = tasks.map_stream(share, _partition_counts(weights, frequent), "place int, counts binary")
        seen, expected = np.zeros_like(weights), np.zeros_like(weights)
        by_place = [table[BIASES:].reshape(-1, NEIGHBOURS * WIDTH) for table in (seen, expected)]
        for part in tasks.map_stream(counts.repartition("place"), _summed_counts, "places binary, counts binary").collect():
            at = np.frombuffer(part["places"], np.int64)
            for table, sums in zip(by_place, np.hsplit(np.frombuffer(part["counts"], np.float32).reshape(len(at), -1), 2)):
                table[at] = sums
        step(weights, seen, expected)
    return weights


def _in_groups(group_bytes: int):
    """Consecutive texts of a partition in groups of about ``group_bytes``."""
    def run(batches):
        task, used = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = used + np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            used = int(ends[-1]) if len(ends) else used
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((task << 32) + ends // group_bytes)],
                                             names=["id", "text", "part"])
    return run


def _group_words(batches):
    """Distinct words of the texts of each group. A group's texts stand together, so its words are
    held until the next group begins."""
    group, held = None, []
    for batch in batches:
        for own, part in batch.groupby("part"):
            if own != group and held:
                yield pd.DataFrame({"part": group, "word": held[0]})
                held = []
            group, texts = own, [hashing.utf8(t) for t in part["text"]]
            words = [np.unique(tokens(texts[lo:hi])[0].view(np.int64)) for lo, hi in hashing.chunks(texts, PIECE_BYTES)]
            held = [np.unique(np.concatenate(held + words))]
    if held:
        yield pd.DataFrame({"part": group, "word": held[0]})


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    updates: int = UPDATES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Log10 probability of every text under the model and under a smoothed unigram model.

    Words are runs of non-space characters after lower-casing A-Z; each text ends with an end
    token. Both models learn from the documents that are not held out. Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score, score.

    Texts are scored in groups of about ``group_bytes``; a group gets the counts of its own
    words only, so no task holds the whole vocabulary. Missing and empty texts consist of the
    end token. Rows without an id take part in training. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = tasks.stored(tasks.map_stream(docs, _partition_words, "word bigint, kind int, n bigint")
                           .groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")), "word-counts")
    top = counted.orderBy(F.desc("n"), "word").limit(OWN).toPandas()
    frequent = pd.Series(np.arange(1, len(top) + 1), top["word"].to_numpy(np.int64)).sort_index()
    totals, types = np.zeros(LEAVES), np.zeros(LEAVES)
    for row in counted.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        totals[row["kind"]], types[row["kind"]] = row["n"], row["types"]
    np.subtract.at(totals, top["kind"].to_numpy(np.int64), top["n"])
    np.subtract.at(types, top["kind"].to_numpy(np.int64), 1)
    totals[1:len(top) + 1], types[1:len(top) + 1] = top["n"], 1
    is_train = F.pmod(F.crc32(F.coalesce(F.col("id").cast("string"), F.lit(""))), F.lit(HELD_OUT_FOLDS)) != HELD_OUT
    texts, size = docs.where(is_train).agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    totals[0], types[0] = texts, texts > 0
    train_tokens, known_types = int(totals.sum()), int(types.sum())
    weights = train(docs.where(is_train), size, frequent, totals, updates)

    dealt = tasks.stored(docs.mapInArrow(_in_groups(group_bytes), "id bigint, text string, part bigint"), "text-groups")
    # Two tasks may each read a part of a group, so a few words come twice; the search for counts allows it.
    needed = dealt.select("text", "part").mapInPandas(_group_words, "part bigint, word bigint")
    known = (needed.join(counted.select("word", "n"), "word")
             .groupBy("part").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("ns")))

    def base(count):
        return np.log10((count + 0.5) / (train_tokens + 0.5 * (known_types + 1)))

    def score(key, part, vocabulary):
        if len(vocabulary):
            order = np.argsort(vocabulary["words"].iloc[0])
            value, n = vocabulary["words"].iloc[0][order], vocabulary["ns"].iloc[0][order]
        else:
            value, n = np.zeros(1, np.int64), np.zeros(1, np.int64)
        out = []
        data = [hashing.utf8(t) for t in part["text"]]
        for lo, hi in hashing.chunks(data, PIECE_BYTES):
            words, leaves, counts = tokens(data[lo:hi])
            at = np.minimum(np.searchsorted(value, words.view(np.int64)), len(value) - 1)
            count = np.where(value[at] == words.view(np.int64), n[at], 0)
            leaves = own_leaves(words, leaves, frequent)
            inside = np.log10((count + 0.5) / (totals[leaves] + 0.5 * (types[leaves] + 1)))
            inside[leaves <= OWN] = 0  # the word is alone on its leaf
            doc = np.repeat(np.arange(hi - lo), counts)
            found = log_probabilities(weights, *sequences(words, leaves, counts))
            out.append(pd.DataFrame({
                "n_tokens": counts + 1, "n_known": np.bincount(doc, count > 0, hi - lo).astype(np.int64) + (texts > 0),
                "base_score": np.bincount(doc, base(count), hi - lo) + base(texts),
                "score": np.bincount(doc, inside, hi - lo)
                + np.bincount(np.repeat(np.arange(hi - lo), counts + 1), found, hi - lo)}))
        result = pd.concat(out, ignore_index=True)
        result["doc_id"] = pd.array(part["id"], "Int64")
        result["held_out"] = [held_out(i) for i in part["id"]]
        result["train_tokens"] = train_tokens
        return result[["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]]

    return dealt.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
