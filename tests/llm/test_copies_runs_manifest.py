"""Exact copies, periodic runs and the dataset manifest on small made-up rows, against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecare.llm import dataset_manifest, exact_copies, periodic_runs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, tree string"
BIG = 9007199254740993  # not a double


def rows() -> list[tuple]:
    draw = random.Random(3)
    texts = [None, "", "a", "A", "a ", "é", "b b", "long " * 3000]
    out = [(i, draw.choice(["x", "x", "x", "", "é", None]), "en", i, draw.choice(texts), "h", "t") for i in range(300)]
    return out + [(BIG, "y", None, None, "a", None, None), (None, "y", "en", 1, "a", "h", "t"),
                  (7, "again", "en", 7, "a", "h", "t")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_copies(keep):
    groups = defaultdict(list)
    for r in rows():
        groups[r[4] or ""].append(r[0])
    return sorted(((i, keep(x for x in ids if x is not None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids), key=str)


@pytest.mark.parametrize("content_hash", [exact_copies.content_hash, lambda text: F.length(text) % 2])
def test_exact_copies(docs, content_hash):
    """The second hash puts most different texts together; they must stay apart."""
    got = exact_copies.exact_copies(docs, content_hash=content_hash).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) \
        == expected_copies(max)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)


def test_exact_copies_keep_the_first(docs):
    got = exact_copies.exact_copies(docs, keep=F.min).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) \
        == expected_copies(min)


def runs_by_hand(words, least):
    """Every stretch in which words some distance apart are equal, with its smallest distance."""
    out = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                out.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e, p) for (s, e), p in out.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force():
    draw = random.Random(5)
    for _ in range(300):
        docs = []
        for _ in range(draw.randrange(1, 5)):
            words = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(30))]
            docs.append(words + (words[:draw.randrange(1, 8)] * 6)[:draw.randrange(40)])
        least, want, first = draw.choice([2, 12]), [], 0
        for words in docs:
            want += [(s + first, e + first, p) for s, e, p in runs_by_hand(words, least)]
            first += len(words)
        ids, counts = np.array(sum(docs, []), np.int64), np.array([len(d) for d in docs])
        assert [tuple(r) for r in periodic_runs.periodic_runs(ids, counts, least).tolist()] == want


def test_periodic_runs_of_documents(spark, empty):
    data = [(BIG, "so\tit goes " + "and on\n" * 20 + "x"), (None, "a " * 12), (2, None), (3, " \n "), (3, "a " * 11),
            (4, "ä ä " * 13), (5, " ".join(map(str, range(5000))) + " 4999" * 5000)]
    docs = spark.createDataFrame([(i, t, "r", "c") for i, t in data], "doc_id long, text string, runs string, collapsed string")
    got = sorted(([r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]]
                  for r in periodic_runs.find_periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        [BIG, [(3, 40, 2)], "so it goes and on x"], [None, [(0, 12, 1)], "a"], [2, [], ""], [3, [], ""],
        [3, [], " ".join("a" * 11)], [4, [(0, 13, 1)], "ä ä"],
        [5, [(4999, 5001, 1)], " ".join(map(str, range(5000)))]], key=str)
    assert periodic_runs.find_periodic_runs(empty).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_and_siblings(nodes):
    above, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, siblings in enumerate(above):
            first = at[i] // 16 * 16
            siblings += nodes[first:at[i]] + nodes[at[i] + 1:first + 16]
            at[i] //= 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], above


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_matches_plain_tree(docs, height):
    """With superblocks of one level, even a few documents take several exchanges."""
    sources = defaultdict(list)
    for r in rows():
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5]))
        sources[r[1]].append((r[0] is not None, r[0] or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [root_and_siblings([leaf for *_, leaf in sorted(sources[s])]) for s in names]
    root, outer = root_and_siblings([t[0] for t in trees])
    want = {(leaf, tree[0], root, digest("".join(own + above)))
            for s, tree, above in zip(names, trees, outer) for (*_, leaf), own in zip(sorted(sources[s]), tree[1])}
    changed = docs.withColumn("arrived", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    got = dataset_manifest.dataset_manifest(changed, {"text": "arrived"}, with_proofs=True, height=height).collect()
    assert len(got) == len(rows())
    assert {(r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got} == want
    assert all(digest(r["proof"]) == r["proof_sha256"] for r in got)
    changed_ids = {r["doc_id"] for r in changed.where("not text <=> arrived").collect()}
    assert changed_ids and {r["doc_id"] for r in got if not r["verified"]} == changed_ids
    assert BIG in {r["doc_id"] for r in got}


def test_manifest_of_few_documents(spark, empty, docs):
    assert dataset_manifest.dataset_manifest(empty).count() == 0
    assert exact_copies.exact_copies(empty).count() == 0
    one = dataset_manifest.dataset_manifest(docs.where(F.col("doc_id") == BIG)).collect()
    assert [(r["root"], r["proof_sha256"], r["verified"]) for r in one] == [(one[0]["leaf"], digest(""), True)]
