"""Token ids on disk: one small compressed frame per document with a shared dictionary.

A Zstandard dictionary is trained once on serialized id arrays, so that even short documents
compress well alone. Documents lie in id order in blocks; a block holds the frames one after
another with their offsets, so any document can be read without its neighbours. Every block
names the hash of the dictionary it needs.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare import session
from tablecare.llm import ordered

END_ID = 0
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 1000
SAMPLE_BLOCKS, BLOCK_IDS = 16, 2048
FILE_BLOCK_BYTES = 4 << 20
CACHED_WORDS = 1_500_000
WORDS_A_CALL = 500

_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts with a byte-level tokenizer file, remembering the ids of words.

    The tokenizer never joins a space to what stands before it, so a text's ids are those of
    its words, each with the space before it. Texts with runs of white space, or with the string of a
    special token, are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.starts = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ")
                                for i in range(size)])
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> Encoder:
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode new words, many in one text, and cut its ids before every space. A word that
        is empty or starts with white space has no ids of its own: they depend on the word
        before."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update((w, None) for w in new if not w or w[0].isspace())
        new = [w for w in new if w and not w[0].isspace()]
        groups = [new[i:i + WORDS_A_CALL] for i in range(0, len(new), WORDS_A_CALL)]
        encoded = self.tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        width = self.kind.itemsize
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, self.kind)
            cuts = np.flatnonzero(self.starts[ids])
            if len(cuts) != len(group):  # a vocabulary without marked spaces
                self.known.update((w, self.whole(" " + w)) for w in group)
                continue
            data, ends = ids.tobytes(), np.append(cuts[1:], len(ids)) * width
            self.known.update(zip(group, map(data.__getitem__, map(slice, (cuts * width).tolist(), ends.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Serialized ids of each text."""
        split = [None if any(s in t for s in self.special) else t.split(" ") for t in texts]
        self.learn({w for words in split if words for w in words[1:]})
        known, out = self.known, []
        for text, words in zip(texts, split):
            if words is None:
                out.append(self.whole(text))
                continue
            tail = [known[w] for w in words[1:]]
            try:
                out.append((self.whole(words[0]) if words[0] else b"") + b"".join(tail))
            except TypeError:  # runs of white space
                out.append(self.whole(text))
        return out


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary; with too few samples to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:] or b"\0" * 8


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def _sampled(docs: DataFrame, tokenizer: str) -> list[bytes]:
    """Blocks of ids spread over the documents with the lowest id hashes. The sample only
    decides how well the files compress."""
    ids = [r["id"] for r in docs.select("id").where("id is not null")
           .orderBy(F.xxhash64("id")).limit(SAMPLE_DOCUMENTS).collect()]

    def run(batches):
        encoder = Encoder.of(tokenizer)
        for batch in batches:
            out = []
            for data in encoder.encode(batch["text"].tolist()):
                step = BLOCK_IDS * encoder.kind.itemsize
                blocks = [data[i:i + step] for i in range(0, len(data), step)]
                out += blocks[::max(1, -(-len(blocks) // SAMPLE_BLOCKS))]
            yield pd.DataFrame({"block": out})

    rows = docs.where(F.col("id").isin(ids)).select("text").mapInPandas(run, "block binary")
    return [bytes(r["block"]) for r in rows.toLocalIterator()]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every document and write its ids with ``end_id`` appended under ``path``.

    ``path/dictionary`` holds the shared dictionary and its hash, ``path/blocks`` the
    documents in ascending id order. A missing text is written as an empty one; rows without
    an id come first; rows that repeat an id are all written. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    shared = train_dictionary(_sampled(docs, tokenizer))
    name = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(name, bytearray(shared))], "dictionary_hash string, content binary") \
        .coalesce(1).write.parquet(os.path.join(path, "dictionary"))
    bounds = ordered.range_bounds(docs.select("id"))

    def encode(batches):
        encoder = Encoder.of(tokenizer)
        compressor = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(shared))
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            for lo in range(0, len(batch), 250):
                part = batch.iloc[lo:lo + 250]
                data = [d + end for d in encoder.encode(part["text"].tolist())]
                yield pd.DataFrame({"id": part["id"], "part": part["part"],
                                    "n": [len(d) // encoder.kind.itemsize for d in data],
                                    "width": encoder.kind.itemsize,
                                    "frame": [compressor.compress(d) for d in data]})

    def pack(batches):
        held, size, part, before = [], 0, None, 0
        for batch in batches:
            for row in zip(batch["id"], batch["part"], batch["n"], batch["width"], batch["frame"]):
                if held and (row[1] != part or size > FILE_BLOCK_BYTES):
                    yield block(held, part, before)
                    before = before + sum(r[2] for r in held) if row[1] == part else 0
                    held, size = [], 0
                part = row[1]
                held.append(row)
                size += len(row[4])
        if held:
            yield block(held, part, before)

    def block(rows, part, before):
        return pd.DataFrame({
            "part": [part], "ids_before": [before], "dictionary_hash": [name], "id_bytes": [rows[0][3]],
            "doc_ids": [pd.array([r[0] for r in rows], "Int64").to_numpy(object, na_value=None)],
            "n_ids": [np.array([r[2] for r in rows])],
            "offsets": [np.cumsum([0] + [len(r[4]) for r in rows])],
            "frames": [b"".join(r[4] for r in rows)]})

    encoded = (docs.withColumn("part", F.coalesce(ordered.range_of(F.col("id"), bounds), F.lit(0)))
               .mapInPandas(encode, "id bigint, part int, n bigint, width int, frame binary"))
    (ordered.in_order(encoded, bounds, "id", "n", "frame")
     .mapInPandas(pack, "part int, ids_before bigint, dictionary_hash string, id_bytes int, "
                        "doc_ids array<bigint>, n_ids array<bigint>, offsets array<bigint>, frames binary")
     .write.parquet(os.path.join(path, "blocks")))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder written by :func:`write_token_files`: doc_id, start (ids of all
    documents before it), n_tokens, ids_crc32 (of the ids as 32-bit little-endian integers)
    and, if asked for, the ids."""
    session.ship_package(spark)
    shared = {r["dictionary_hash"]: bytes(r["content"])
              for r in spark.read.parquet(os.path.join(path, "dictionary")).collect()}
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    totals = (blocks.groupBy("part").agg(F.max(
        F.col("ids_before") + F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
        .orderBy("part").collect())  # one row per written range
    starts, total = {}, 0
    for row in totals:
        starts[row["part"]] = total
        total += row["n"]

    def decode(batches):
        readers = {k: zstandard.ZstdDecompressor(dict_data=_dictionary(v)) for k, v in shared.items()}
        for batch in batches:
            for block in batch.itertuples(index=False):
                reader, kind = readers[block.dictionary_hash], f"<u{block.id_bytes}"
                first = starts[block.part] + block.ids_before + np.cumsum(block.n_ids) - block.n_ids
                ids = [np.frombuffer(reader.decompress(block.frames[a:b]), kind).astype("<u4")
                       for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                out = {"doc_id": pd.array(block.doc_ids, "Int64"), "start": first,
                       "n_tokens": [len(x) for x in ids], "ids_crc32": [zlib.crc32(x) for x in ids]}
                if with_ids:
                    out["ids"] = [x.astype(np.int64) for x in ids]
                yield pd.DataFrame(out)

    return blocks.mapInPandas(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
                                      + ", ids array<bigint>" * with_ids)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document, decompressing only its own frame."""
    block = (spark.read.parquet(os.path.join(path, "blocks"))
             .withColumn("at", F.array_position("doc_ids", doc_id).cast("int")).where("at > 0")
             .select("dictionary_hash", "id_bytes",
                     F.expr("substring(frames, cast(offsets[at - 1] + 1 as int), "
                            "cast(offsets[at] - offsets[at - 1] as int))").alias("frame")).first())
    if block is None:
        raise KeyError(doc_id)
    shared = (spark.read.parquet(os.path.join(path, "dictionary"))
              .where(F.col("dictionary_hash") == block["dictionary_hash"]).first()["content"])
    data = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(shared))).decompress(bytes(block["frame"]))
    return np.frombuffer(data, f"<u{block['id_bytes']}").tolist()
