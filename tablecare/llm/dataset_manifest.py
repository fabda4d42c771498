"""One digest for a whole dataset, and a proof for each document that it belongs to it.

The documents of a source are the leaves of a tree in which up to 16 neighbours share a parent, and
the sources' trees are the leaves of one more. Leaves are handled in superblocks of ``16 ** height``
neighbours. Each is first reduced to its top node; the few top nodes form trees of their own and
are treated alike, until one node is left. On the way back every superblock meets the nodes it needs
from outside in one cogrouped task, which completes the proofs of its leaves.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare import session
from tablecare.llm import tasks

FAN_OUT = 16
HEIGHT = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: every value with its length in bytes, ``-`` for a missing one."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_of(digests: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of one superblock, leaves first. It is reduced ``height`` times, or until one
    node is left if it holds the whole tree of ``size`` leaves."""
    levels = [digests]
    while len(levels) <= height and (size > FAN_OUT ** height or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([parent(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    return levels


def path(levels: list[list[str]], leaf: int) -> list[str]:
    """What stands before and after the leaf's ancestor among its siblings, for each level."""
    out = []
    for nodes in levels[:-1]:
        first = leaf - leaf % FAN_OUT
        out += ["".join(nodes[first:leaf]), "".join(nodes[leaf + 1:first + FAN_OUT])]
        leaf //= FAN_OUT
    return out


def fold(digest: str, siblings: list[str]) -> str:
    """The root that a digest and the siblings on its way up give."""
    for before, after in zip(siblings[::2], siblings[1::2]):
        digest = parent([before, digest, after])
    return digest


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows``, stored, with ``place`` (number within its tree, from 0) and ``size`` of the tree.

    Rows are dealt out in ranges of the whole order, so a large tree spreads over many tasks, and
    numbered inside their task; only one row per task and tree is needed to add up the numbers.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.repartitionByRange(parts, tree, *order).sortWithinPartitions(tree, *order)
             .withColumn("at", F.monotonically_increasing_id()))
    dealt = tasks.stored(dealt, "manifest-leaves").withColumn("part", F.shiftright("at", 33))
    counts = dealt.groupBy("part", tree).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    counts = counts.selectExpr(
        "part", tree, f"sum(rows) over (partition by {tree} order by part) - rows - first as shift",
        f"sum(rows) over (partition by {tree}) as size")
    return dealt.join(counts, ["part", tree]).withColumn("place", F.expr("at + shift")).drop("at", "part", "shift")


def _in_groups(rows: DataFrame, total: int, height: int) -> DataFrame:
    """Adds the task group of each superblock, for ``total`` nodes. Small trees share groups."""
    groups = -(-total // FAN_OUT ** height) or 1
    return rows.withColumn("bucket", F.pmod(F.xxhash64("tree", "block"), F.lit(groups)))


def _in_superblocks(nodes: DataFrame, total: int, height: int) -> DataFrame:
    return _in_groups(nodes.withColumn("block", F.expr(f"place div {FAN_OUT ** height}")), total, height)


def _superblocks(rows: pd.DataFrame):
    """The superblocks of a task group, with their leaves in order."""
    rows = rows.sort_values(["tree", "place"], ignore_index=True)
    for (tree, block), own in rows.groupby(["tree", "block"], sort=False):
        yield tree, block, own


def _tops(height: int):
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(tree, block, -(-int(own["size"].iloc[0]) // FAN_OUT ** height),
              levels_of(own["digest"].tolist(), own["size"].iloc[0], height)[-1][0])
             for tree, block, own in _superblocks(rows)], columns=["tree", "place", "size", "digest"])
    return work


def _paths(height: int):
    def work(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        above = {(o.tree, o.block): o for o in outer.itertuples()}
        out = []
        for tree, block, own in _superblocks(rows):
            levels, top = levels_of(own["digest"].tolist(), own["size"].iloc[0], height), above[tree, block]
            out += [(tree, place, path(levels, i) + list(top.siblings), top.root)
                    for i, place in enumerate(own["place"])]
        return pd.DataFrame(out, columns=["tree", "place", "siblings", "root"])
    return work


def _proofs(height: int, with_proofs: bool):
    def work(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        above = {(o.tree, o.block): o for o in outer.itertuples()}
        out = []
        for tree, block, own in _superblocks(rows):
            levels, top = levels_of(own["digest"].tolist(), own["size"].iloc[0], height), above[tree, block]
            outside = list(top.siblings)
            for i, row in enumerate(own.itertuples()):
                siblings = path(levels, i) + outside
                proof = "".join(siblings)
                out.append((row.doc_id, row.digest, top.subroot, top.root, hashlib.sha256(proof.encode()).hexdigest(),
                            fold(row.received, siblings), proof if with_proofs else None))
        return pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "proof"])
    return work


def _tops_of(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.select("bucket", "tree", "block", "place", "size", "digest").groupBy("bucket").applyInPandas(
        _tops(height), "tree string, place long, size long, digest string")


def node_paths(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """For every node (``tree``, ``place``, ``size``, ``digest``) the siblings on its way to the root
    of its tree and that ``root``."""
    nodes = tasks.stored(nodes.select("tree", "place", "size", "digest"), "manifest-nodes")
    total, largest = nodes.agg(F.count(F.lit(1)), F.max("size")).first()
    if (largest or 0) <= 1:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("siblings"),
                            F.col("digest").alias("root"))
    nodes = _in_superblocks(nodes, total, height)
    outer = node_paths(_tops_of(nodes, height), height).withColumnRenamed("place", "block")
    outer = _in_groups(outer, total, height)
    return nodes.groupBy("bucket").cogroup(outer.groupBy("bucket")).applyInPandas(
        _paths(height), "tree string, place long, siblings array<string>, root string")


def dataset_manifest(docs: DataFrame, received: dict[str, str] | None = None, with_proofs: bool = False,
                     height: int = HEIGHT) -> DataFrame:
    """One row per document: its ``leaf`` digest, the ``subroot`` of its source, the ``root`` of the
    dataset, the digest of its proof (all siblings on its way up, from left to right on each level)
    and, with ``with_proofs``, the proof itself.

    ``received`` names, for columns of the documents, the columns of ``docs`` that hold what arrived
    of them elsewhere. ``folded_root`` is the root that the received row gives with the original
    proof, and ``verified`` tells whether it is the dataset's.

    The leaves of a source stand in the order of ``doc_id``, missing ids first; rows with the same id
    are ordered by their digests. Sources stand in binary order, the missing one first. Missing values
    count as such, unlike empty texts. A dataset of one document has its leaf as root and an empty
    proof; an empty table gives no rows. Columns that are not part of the manifest are ignored.
    """
    session.ship_package(docs.sparkSession)
    received = received or {}
    digest = leaf_digest([F.col(c) for c in COLUMNS])
    arrived = leaf_digest([F.col(received.get(c, c)) for c in COLUMNS])
    same = F.lit(True)
    for name, other in received.items():
        same = same & F.col(name).eqNullSafe(F.col(other))
    # As text an id stays exact in Python, also beside missing ones.
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        "doc_id", digest.alias("digest"), F.when(~same, arrived).alias("received"))
    leaves = numbered(rows, "tree", "doc_id", "digest", "received").withColumns(
        {"doc_id": F.col("doc_id").cast("string"), "received": F.coalesce("received", "digest")})
    total = docs.count()
    leaves = _in_superblocks(leaves, total, height)

    blocks = tasks.stored(node_paths(_tops_of(leaves, height), height), "manifest-blocks")
    subroots = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"),
                                                F.col("root").alias("digest"))
    sources = numbered(subroots, "tree", "source")
    above = (node_paths(sources, height).join(sources.select("place", "source"), "place")
             .select(F.col("source").alias("tree"), F.col("siblings").alias("outside"), F.col("root").alias("top")))
    outer = _in_groups(blocks.join(above, "tree").select(
        "tree", F.col("place").alias("block"), F.col("root").alias("subroot"),
        F.concat("siblings", "outside").alias("siblings"), F.col("top").alias("root")), total, height)
    proofs = (leaves.select("bucket", "tree", "block", "place", "size", "doc_id", "digest", "received")
              .groupBy("bucket").cogroup(outer.groupBy("bucket")).applyInPandas(
                  _proofs(height, with_proofs), "doc_id string, leaf string, subroot string, root string, "
                  "proof_sha256 string, folded_root string, proof string"))
    out = proofs.withColumns({"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType),
                              "verified": F.col("folded_root") == F.col("root")})
    return out if with_proofs else out.drop("proof")
