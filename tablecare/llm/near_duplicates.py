"""Near-duplicate documents by b-bit MinHash over word shingles.

Every document gets 128 minimum hashes of its distinct five-word shingles. Bands of four
minima propose candidates; of each minimum only the lowest four bits are kept, packed as
bit planes, and the share of equal values, corrected for chance collisions, estimates the
similarity of a candidate pair by counting bits. Pairs that may reach the threshold are
then confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import components, hashing, tasks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HASHES, BAND_ROWS, LOW_BITS = 128, 4, 4
# A pair is confirmed when its estimate is at most this far below the threshold: over four
# standard deviations of an estimate from 128 four-bit values.
MARGIN = 0.17
BLOCK_ROWS = 4096
NEAREST = 3

_draw = np.random.default_rng(7)
FACTORS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)
PLANES = [f"p{i}" for i in range(LOW_BITS * HASHES // 64)]
SIGNATURE = ", ".join(f"{p} bigint" for p in PLANES)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, counts = hashing.word_hashes(texts)
    out, at = [], 0
    for n in counts.tolist():
        own = words[at:at + n]
        at += n
        runs = hashing.run_hashes(own, min(n, size)) if n else own
        out.append(np.unique(runs + np.uint64(min(n, size))) if n else runs)
    return out


def signatures(sets: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Set digests, band keys and packed low bits of non-empty shingle sets."""
    joined = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    short = (joined >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((HASHES, len(sets)), np.uint32)
    value = np.empty_like(short)
    for i in range(HASHES):
        np.multiply(short, FACTORS[i], out=value)
        value += OFFSETS[i]
        minima[i] = np.minimum.reduceat(value, first)
    bands = np.zeros((len(sets), HASHES // BAND_ROWS), np.uint64)
    for i in range(HASHES):
        band = bands[:, i // BAND_ROWS]
        band[:] = band * np.uint64(hashing.BASE) + minima[i] + np.uint64(i + 1)
    out = {"digest_a": np.add.reduceat(hashing.mix(joined ^ np.uint64(0x5DEECE66D)), first),
           "digest_b": np.add.reduceat(hashing.mix(joined ^ np.uint64(0x2545F4914F6CDD1D)), first),
           "bands": hashing.mix(bands)}
    weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for i, name in enumerate(PLANES):
        bit, part = divmod(i, HASHES // 64)
        bits = (minima[part * 64:part * 64 + 64] >> np.uint32(bit)) & np.uint32(1)
        out[name] = (bits.astype(np.uint64) * weights[:, None]).sum(axis=0, dtype=np.uint64)
    return out


def _sign(size: int):
    def work(batch: pd.DataFrame):
        texts = [hashing.utf8(t) for t in batch["text"]]
        ids = batch["id"].to_numpy()
        for lo, hi in hashing.chunks(texts):
            sets = shingle_sets(texts[lo:hi], size)
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            out = pd.DataFrame({"id": ids[lo:hi], "shingles": counts})
            cols = signatures([sets[i] for i in full]) if len(full) else {}
            for name in ["digest_a", "digest_b", *PLANES]:
                column = np.zeros(len(sets), np.int64)
                if len(full):
                    column[full] = cols[name].view(np.int64)
                out[name] = column
            bands = np.empty(len(sets), object)
            for row, i in enumerate(full):
                bands[i] = cols["bands"][row].view(np.int64)
            out["bands"] = bands
            yield out
    return work


def _sets_of(wanted: tasks.Members, size: int):
    def work(batch: pd.DataFrame):
        batch = batch[wanted.test(batch["id"].to_numpy())]
        texts = [hashing.utf8(t) for t in batch["text"]]
        ids = batch["id"].to_numpy()
        for lo, hi in hashing.chunks(texts):
            sets = shingle_sets(texts[lo:hi], size)
            yield pd.DataFrame({"id": ids[lo:hi], "items": [s.view(np.int64) for s in sets]})
    return work


def estimate(differing, hashes: int = HASHES):
    """Similarity from the number of differing low-bit values, corrected for the values
    that agree by chance. Takes a number, an array or a column."""
    chance = 2.0 ** -LOW_BITS
    return (1 - differing / hashes - chance) / (1 - chance)


def _differing(left: str, right: str):
    """Number of values that differ between two packed signatures, by counting bits."""
    parts = HASHES // 64
    total = F.lit(0)
    for part in range(parts):
        unequal = F.lit(0).cast("long")
        for name in PLANES[part::parts]:
            unequal = unequal.bitwiseOR(F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}")))
        total = total + F.bit_count(unequal)
    return total


def _set_table(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Shingle sets (id, items) of the documents in ``ids``. A bitmap of the ids keeps the
    texts of other documents from being parsed or moved."""
    wanted = tasks.members(ids, ids.count())
    return tasks.stored(tasks.map_batches(docs, _sets_of(wanted, size), "id bigint, items array<bigint>")
                        .join(ids, "id"), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    sets = _set_table(ids, docs, size)
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("left") + F.size("right") - both))
            .select("a", "b"))


def _nearest_leaders(rows: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """For each document the most similar of its buckets' leaders.

    Each bucket's leader is drawn by a hash, so a document in many buckets of one large
    group meets many of its members, at a cost of one row per document and bucket.
    """
    first = rows.groupBy("key").agg(F.min_by("id", F.xxhash64("key", "id")).alias("leader"))
    proposed = (rows.join(first, "key").where("leader != id").select("leader", "id").distinct())
    scored = (proposed
              .join(signed.select(F.col("id").alias("leader"), F.struct(*PLANES).alias("x")), "leader")
              .join(signed.select("id", F.struct(*PLANES).alias("y")), "id")
              .withColumn("likeness", estimate(_differing("x", "y"))))
    best = (scored.where(F.col("likeness") >= least)
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("likeness", "leader")), asc=False)
                               .alias("leaders"))  # at most one leader per band
            .select("id", F.explode(F.slice("leaders", 1, NEAREST)["leader"]).alias("leader")))
    return best.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _block_links(least: float, percent: int):
    """Links between different components in each run of equal (key, block) rows of a sorted
    partition: one for every two components that are joined there.

    Bit counts of the packed signatures leave the pairs worth a look; those are compared on
    their shingles, cut to 32 bits, unless earlier links have joined them already.
    """
    most = HASHES * (1 - (least * (1 - 2.0 ** -LOW_BITS) + 2.0 ** -LOW_BITS))
    parts = HASHES // 64

    def links(planes, ids, comps, side, items):
        found, comps, dense = [], comps.copy(), None
        for i in range(len(ids) - 1):
            unequal = planes[i + 1:] ^ planes[i]
            count = sum(np.bitwise_count(np.bitwise_or.reduce(unequal[:, p::parts], axis=1)).astype(int)
                        for p in range(parts))
            good = (count <= most) & (comps[i + 1:] != comps[i])
            if side[i] >= 0:  # a pair of blocks: only pairs across them
                good &= side[i + 1:] != side[i]
            near = np.flatnonzero(good) + i + 1
            if not len(near):
                continue
            if dense is None:
                sizes = np.array([len(x) for x in items])
                values, dense = np.unique(np.concatenate(items), return_inverse=True)
                dense = np.split(dense, np.cumsum(sizes)[:-1])
                mark = np.zeros(len(values), bool)
            mark[dense[i]] = True
            ends = np.cumsum(sizes[near])
            shared = np.add.reduceat(mark[np.concatenate([dense[j] for j in near])].astype(np.int64),
                                     ends - sizes[near])
            mark[dense[i]] = False
            for j in near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]:
                if comps[i] != comps[j]:
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    comps[comps == comps[j]] = comps[i]
        return found

    def run(batches):
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rest["key"] == rest["key"].iloc[-1]) & (rest["block"] == rest["block"].iloc[-1])
            yield from blocks(rest[~last])
            rest = rest[last]
        if rest is not None:
            yield from blocks(rest)

    def blocks(rows: pd.DataFrame):
        if not len(rows):
            return
        key, block = rows["key"].to_numpy(), rows["block"].to_numpy()
        columns = (np.ascontiguousarray(rows[PLANES].to_numpy()).view(np.uint64), rows["id"].to_numpy(),
                   rows["component"].to_numpy(), rows["side"].to_numpy(), rows["items"].to_numpy())
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1
        out = {link for lo, hi in zip([0, *cuts], [*cuts, len(rows)]) if hi - lo > 1
               for link in links(*(c[lo:hi] for c in columns))}
        if out:
            yield pd.DataFrame(list(out), columns=["a", "b"])

    return run


def _across_components(rows: DataFrame, signed: DataFrame, labels: DataFrame, docs: DataFrame,
                       size: int, percent: int, block_rows: int) -> DataFrame:
    """Links that join the different components of any bucket, all its pairs considered.

    A bucket of more than ``block_rows`` documents is cut into blocks, and each pair of
    blocks is compared as a unit of its own, so no task holds more than two blocks.
    """
    labelled = (rows.join(labels, rows["id"] == labels["node"], "left")
                .select("key", "id", F.coalesce("component", "id").alias("component")))
    mixed = (labelled.groupBy("key")
             .agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    left = tasks.stored(labelled.join(mixed, "key"), "buckets")
    sets = _set_table(left.select("id").distinct(), docs, size)
    short = F.transform("items", lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)))
    members = (left.join(signed.select("id", *PLANES), "id")
               .join(sets.select("id", short.alias("items")), "id")
               .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    single = members.where("blocks = 1").withColumns({"block": F.lit(0), "side": F.lit(-1)})
    # Block pair (i, j) gets both blocks; within (i, i) every pair counts.
    cut = (members.where("blocks > 1")
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
           .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")))
           .drop("other"))
    dealt = (single.unionByName(cut).select("key", "block", "side", "id", "component", "items", *PLANES)
             .repartition("key", "block").sortWithinPartitions("key", "block"))
    return dealt.mapInPandas(_block_links(percent / 100 - MARGIN, percent), "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Words are runs of non-space characters after lower-casing A-Z. Documents are linked
    when the Jaccard similarity of their distinct ``size``-word shingles is at least
    ``percent`` percent; a component is everything reachable over links, named by its
    smallest id, which is the one kept. A shorter text counts as one shingle.

    Texts with equal shingle sets are joined first and represented by their smallest id.
    Each representative is linked to its most similar bucket leaders, confirmed on full sets;
    afterwards the buckets that still hold different components are searched for every
    link between them, so large groups of copies cost few comparisons and no component is left
    apart. A pair at
    the threshold is missed by every band with a probability below 0.00001.

    Missing or wordless texts have no shingles and are linked with nothing. Rows without an
    id are returned with a missing component and kept. Rows that repeat an id are one
    document to the links. Other columns are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    least = percent / 100 - MARGIN
    signed = tasks.stored(tasks.map_batches(
        known, _sign(size), f"id bigint, shingles bigint, digest_a bigint, digest_b bigint, {SIGNATURE}, "
                            "bands array<bigint>"), "signatures")
    content = ["shingles", "digest_a", "digest_b"]
    classes = tasks.stored(signed.where("shingles > 0").groupBy(*content)
                           .agg(F.min("id").alias("id")), "text-classes")
    distinct = signed.join(classes.select("id", *content), ["id", *content], "left_semi")
    banded = distinct.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    rows = tasks.stored(banded.join(shared, "key"), "buckets")
    known_links = tasks.stored(_confirmed(tasks.stored(
        _nearest_leaders(rows, distinct, least), "pairs"), known, size, percent), "near-links")
    labels = components.connected_components(known_links)
    more = tasks.stored(_across_components(rows, distinct, labels, known, size, percent,
                                           block_rows), "pairs")
    if not more.isEmpty():
        labels = components.connected_components(
            known_links.union(_confirmed(more, known, size, percent)))
    grouped = (classes.join(labels, classes["id"] == labels["node"], "left")
               .select(*content, F.coalesce("component", "id").alias("component_id")))
    found = (signed.select("id", *content).join(grouped, content, "left")
             .select(F.col("id").alias("doc_id"), F.col("shingles").alias("n_shingles"),
                     F.coalesce("component_id", "id").alias("component_id")))
    unknown = docs.where("id is null").select(
        F.col("id").alias("doc_id"), F.lit(None).cast("long").alias("n_shingles"),
        F.lit(None).cast("long").alias("component_id"))
    return found.union(unknown).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, with all their columns.

    Of rows that repeat an id, the one with the smallest text hash stays; rows without an id
    all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    dropped = tasks.stored(groups.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    kept = docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
    repeated = tasks.stored(docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("repeated_id"))
                            .agg(F.count("*").alias("n")).where("n > 1").select("repeated_id"), "repeated")
    if repeated.isEmpty():
        return kept
    same = kept[id_col] == repeated["repeated_id"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    single = (kept.join(repeated, same, "left_semi").groupBy(id_col)
              .agg(F.min_by(row, F.xxhash64(text_col)).alias("row")).select("row.*"))
    return kept.join(repeated, same, "left_anti").union(single)
