"""SentencePiece encoding as a shortest path through a weighted transducer.

The transducer reads normalised characters and writes pieces; characters without a piece are
written as bytes. Its states are the pieces just written, and a step to the next piece is free
when the vocabulary's merges would leave these two neighbours apart and costs one when they
would not. For merge-trained vocabularies exactly one path through each text is free, and it is
the segmentation that the merges give; the tropical shortest path finds it in one pass.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import tasks

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Remembered words or parts (twice as many at most), the longest of them, and remembered steps: some
# 100 MB in a worker, whatever the texts.
CACHED, LONGEST_KEY, STEPS = 100_000, 40, 300_000

_compiled: dict[str, Transducer] = {}


class Recent:
    """Values of keys used lately: the last ``CACHED`` ones put in, and as many before them."""

    def __init__(self):
        self.new, self.old = {}, {}

    def get(self, key):
        value = self.new.get(key)
        if value is None:
            value = self.old.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def put(self, key, value):
        if len(self.new) >= CACHED:
            self.new, self.old = {}, self.new
        self.new[key] = value


class Transducer:
    """Normaliser, pieces and byte fallback of a model file, compiled for composition."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(self.texts))]
        self.bytes = {int(t[3:5], 16): i for i, t in enumerate(self.texts) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.ids = {t: i for i, t in enumerate(self.texts) if not special[i]}
        self.coded = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.rank = {t: -model.get_score(i) for t, i in self.ids.items()}
        self.states: dict = {}  # reading a character leads to the next state; "" has the piece read so far
        for text in self.ids:
            state = self.states
            for char in text:
                state = state.setdefault(char, {})
            state[""] = text
        self.written = [bytes([self.byte_of[i]]) if i in self.byte_of else t.replace(SPACE, " ").encode()
                        for i, t in enumerate(self.texts)]
        self.unknown = model.unk_id()
        self.joined = {t[i:i + 2] for t in self.ids for i in range(len(t) - 1)}
        self.steps: dict[str, dict[str, int]] = {}
        self.known_steps = 0
        self.parts, self.units = Recent(), Recent()

    @classmethod
    def of(cls, path: str) -> Transducer:
        if path not in _compiled:
            _compiled[path] = cls(path)
        return _compiled[path]

    @staticmethod
    def normalised(text: str) -> str:
        return SPACE + text.replace(" ", SPACE) if text else ""

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by repeated merging, best rank first."""
        parts, rank = list(text), self.rank.get
        ranks = [rank(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < np.inf:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = rank(parts[i] + parts[i + 1], np.inf)
        return parts

    def steps_from(self, last: str) -> dict[str, int]:
        if self.known_steps > STEPS:
            self.steps, self.known_steps = {}, 0
        return self.steps.setdefault(last, {})

    def step_cost(self, last: str, piece: str) -> int:
        """0 if merging keeps the two pieces as they are, else 1."""
        self.known_steps += 1
        return int(self.merged(last + piece) != ([last, piece] if last else [piece]))

    def shortest_path(self, part: str) -> list[str]:
        """Pieces of the cheapest path. Every start of a text has a free path of its own, so the first
        one found to a place is the cheapest, and others to it need no look. Once the end is reached,
        no later start can lie on its path."""
        size = len(part)
        best: list[str | None] = [""] + [None] * size
        for start in range(size):
            last, state, end = best[start], self.states, start
            costs = self.steps_from(last)
            for char in part[start:]:
                state, end = state.get(char), end + 1
                if state is None and end > start + 1:
                    break
                if best[end] is None:
                    piece = state and state.get("")
                    if piece is None and end == start + 1:
                        piece = char
                    if piece:
                        cost = costs.get(piece)
                        if cost is None:
                            cost = costs[piece] = self.step_cost(last, piece)
                        if not cost:
                            best[end] = piece
                if state is None:
                    break
            if best[size] is not None:
                break
        out, end = [], size
        while end:
            out.append(best[end])
            end -= len(out[-1])
        return out[::-1]

    def byte_ids(self, piece: str) -> bytes:
        """Ids of the bytes of a character without a piece."""
        return b"".join([self.bytes.get(b, self.unknown).to_bytes(4, "little")
                         for b in piece.encode("utf-8", "surrogatepass")])

    def part_ids(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = b"".join([self.coded.get(piece) or self.byte_ids(piece) for piece in self.shortest_path(part)])
            if len(part) <= LONGEST_KEY:
                self.parts.put(part, ids)
        return ids

    def unit_ids(self, unit: str) -> bytes:
        """Ids of a word. No path crosses two characters that no piece holds side by side, so the
        parts between such places are independent."""
        out, start, joined = [], 0, self.joined
        for at in range(1, len(unit)):
            if unit[at - 1:at + 1] not in joined:
                out.append(self.part_ids(unit[start:at]))
                start = at
        out.append(self.part_ids(unit[start:]))
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids. Pieces never hold a space mark after another character, so the path is
        found for each word with the marks before it, and kept for the next time."""
        out = []
        for unit in UNIT.findall(self.normalised(text)):
            ids = self.units.new.get(unit) or self.units.get(unit)
            if ids is None:
                ids = self.unit_ids(unit)
                if len(unit) <= LONGEST_KEY:
                    self.units.put(unit, ids)
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the space put before the text is dropped again."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, piece ids, n_pieces, and whether decoding gives back the
    text (false only for texts that hold the space mark itself).

    ``model`` is a SentencePiece model file that every worker can read. A missing or empty text
    has no pieces. Every row gives a row, also without an id or with a repeated one. Other
    columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def work(batch: pa.RecordBatch):
        transducer = Transducer.of(model)
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            texts = part.column("text").to_pylist()
            ids = [transducer.encode(t) for t in texts]
            sizes = list(map(len, ids))
            pieces = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32),
                                              np.concatenate(ids).astype(np.int32))
            yield part.column("id"), pieces, sizes, [transducer.decode(i) == t for i, t in zip(ids, texts)]

    return tasks.map_arrow(docs, work, "doc_id bigint, pieces array<int>, n_pieces bigint, round_trip boolean")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
