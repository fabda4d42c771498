"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

Addresses, numbers and cards in their plain form are found by pattern. Around what is left of
digits, at-signs and spelled-out addresses, a semi-Markov conditional random field scores
whole candidate spans of up to ``MOST_WORDS`` words and a dynamic program picks boundaries
and kinds together. It is trained on the corpus's own pattern matches, rewritten in the ways
people write such data (no country code, other separators, "name at host dot com").
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm import tasks

KINDS = ("email", "ip", "card", "phone")
MOST_WORDS = 8
FEATURES = 1 << 12
TRAINING_REGIONS = 1200
PASSES = 5
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Longer numbers, short groups of digits in a row, and at-signs and dots in all their forms.
TRIGGER = re.compile(r"[0-9]{3,}|[0-9]{1,2}(?:[ ./-][0-9]{1,2}){3}|@|[(\[](?:at|dot|\.)[)\]]| dot "
                     r"| at [A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[a-z]{2}")
WORD = re.compile(r"\S+")
DIGITS = re.compile(r"[0-9]+")
# Parts hold neither dots nor brackets and give nothing back, so the time grows with the length only.
SPELLED = re.compile(r"[^\s@()\[\]]++(?:@| at |[ ]?[(\[]at[)\]][ ]?)[^\s.@()\[\]]++"
                     r"(?:(?:\.| dot |[ ]?[(\[]dot[)\]][ ]?)[^\s.@()\[\]]++)+")
OCTETS = re.compile(r"[0-9]{1,3}(?:[^0-9A-Za-z]*\.[^0-9A-Za-z]*[0-9]{1,3}){3}")
REACH = 48


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        end = match.end() if match else at + 1
        if match:
            found.append((start, end))
        at = text.find("@", end)
    return found


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans in their plain form for each kind, leftmost and without overlap within a kind."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": _emails(text),
        "ip": [m.span() for m in ADDRESS.finditer(text)
               if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text)
                 if m.end() - m.start() >= 13 and 13 <= len(d := digits(m)) <= 19 and luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else [],
    }


def regions(text: str, taken: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Word spans around triggers, cut where ``taken`` spans lie."""
    near = []
    for match in TRIGGER.finditer(text):
        lo, hi = max(0, match.start() - REACH), match.end() + REACH
        if near and lo <= near[-1][1]:
            near[-1][1] = hi
        else:
            near.append([lo, hi])
    out, taken = [], sorted(taken)
    for lo, hi in near:
        words = [(m.start(), m.end()) for m in WORD.finditer(text, lo, hi)]
        own = [t for t in taken if t[0] < hi and t[1] > lo]
        run = []
        for word in words:
            if any(a < word[1] and b > word[0] for a, b in own):
                out.append(run)
                run = []
            else:
                run.append(word)
        out.append(run)
    return [r for r in out if r and TRIGGER.search(text, max(0, r[0][0] - 1), r[-1][1] + 1)]


def features(text: str, words: list[tuple[int, int]], i: int, j: int) -> list[int] | None:
    """Hashed features of the whole span of words i to j; None when it can hold nothing."""
    span = text[words[i][0]:words[j][1]].rstrip(".,;:!?")
    if len(span) > 80:
        return None
    runs = DIGITS.findall(span)
    count = sum(map(len, runs))
    spelled = SPELLED.fullmatch(span) is not None
    if not spelled and (re.search("[A-Za-z]", span) or count < 7 and not OCTETS.fullmatch(span.strip("()[]"))):
        return None
    before = text[words[i - 1][0]:words[i - 1][1]].lower()[-12:] if i else ""
    marks = "".join(sorted(set(re.sub("[A-Za-z0-9]", "", span))))
    names = ["any", f"spelled {spelled}", f"marks {marks}", f"digits {min(count, 20)}", f"words {j - i + 1}",
             "runs " + " ".join(str(len(r)) for r in runs[:6]), f"before {before}",
             f"octets {len(runs) == 4 and all(len(r) < 4 and int(r) < 256 for r in runs)}",
             f"name {spelled and span.split()[0].isalpha()} {marks}",
             f"luhn {13 <= count <= 19 and luhn(''.join(runs))}"]
    return [zlib.crc32(n.encode()) % FEATURES for n in names]


def _candidates(text, words):
    return [(i, j, f) for i in range(len(words)) for j in range(i, min(len(words), i + MOST_WORDS))
            if (f := features(text, words, i, j)) is not None]


def decode(text: str, words: list[tuple[int, int]], weights: np.ndarray) -> list[tuple[str, int, int]]:
    """Best segmentation of a region; words outside entities score nothing."""
    ending: dict[int, list] = {}
    for i, j, f in _candidates(text, words):
        score = weights[f].sum(axis=0)
        kind = int(score.argmax())
        if score[kind] > 0:
            ending.setdefault(j, []).append((i, kind, float(score[kind])))
    if not ending:
        return []
    best, back = [0.0] * (len(words) + 1), [None] * (len(words) + 1)
    for j in range(len(words)):
        best[j + 1] = best[j]
        for i, kind, score in ending.get(j, ()):
            if best[i] + score > best[j + 1]:
                best[j + 1], back[j + 1] = best[i] + score, (i, kind)
    found, j = [], len(words)
    while j:
        if back[j] is None:
            j -= 1
            continue
        i, kind = back[j]
        start, end = words[i][0], words[j - 1][1]
        found.append((KINDS[kind], start, start + len(text[start:end].rstrip(".,;:!?"))))
        j = i
    return found[::-1]


def train(examples: list[tuple[str, list[tuple[int, int, str]]]], passes: int = PASSES) -> np.ndarray:
    """Weights that maximise the likelihood of the marked spans (start, end, kind)."""
    weights = np.zeros((FEATURES, len(KINDS)))
    prepared = []
    for text, marked in examples:
        words = [(m.start(), m.end()) for m in WORD.finditer(text)]
        gold = {(a, b): KINDS.index(kind) for a, b, kind in marked}
        spans = [(i, j, np.array(f), gold.get((words[i][0], words[i][0] + len(
            text[words[i][0]:words[j][1]].rstrip(".,;:!?"))))) for i, j, f in _candidates(text, words)]
        if spans:
            prepared.append((len(words), spans))
    for turn in range(passes):
        rate = 0.5 / (1 + turn)
        for n, spans in prepared:
            scores = [np.exp(np.clip(weights[f].sum(axis=0), -30, 30)) for _, _, f, _ in spans]
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            ahead[0] = behind[n] = 1
            for end in range(1, n + 1):
                ahead[end] = ahead[end - 1] + sum(
                    ahead[i] * s.sum() for (i, j, _, _), s in zip(spans, scores) if j + 1 == end)
            for start in range(n - 1, -1, -1):
                behind[start] = behind[start + 1] + sum(
                    behind[j + 1] * s.sum() for (i, j, _, _), s in zip(spans, scores) if i == start)
            for (i, j, f, kind), s in zip(spans, scores):
                step = -ahead[i] * behind[j + 1] / ahead[n] * s
                if kind is not None:
                    step[kind] += 1
                weights[f] += rate * step
    return weights


def rewritten(kind: str, value: str, turn: int) -> str:
    """Another way to write a value of a kind."""
    if kind == "email":
        name, host = value.split("@")
        at, dot = ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", "."))[turn % 4]
        return name + at + host.replace(".", dot)
    local = re.sub(r"^\+[0-9]+[ -]?", "", value)
    if kind == "phone" and turn % 3:
        return local if turn % 3 == 1 else re.sub("[ ()-]+", ".", value.lstrip("+"))
    digits = re.sub("[^0-9]", "", local if kind == "phone" else value)
    if kind == "phone" and len(digits) >= 7:
        return " ".join(digits[i:i + 2] for i in range(0, len(digits), 2))
    if kind == "phone":
        return value.lstrip("+")
    return value.replace(".", "[.]") if kind == "ip" else ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))


def _examples(batch: pd.DataFrame):
    """Regions with a rewritten match, and regions without any, each with a random-like key."""
    out = []
    for text in batch["text"]:
        if not isinstance(text, str):
            continue
        plain = [(a, b, k) for k, spans in plain_spans(text).items() for a, b in spans]
        for a, b, kind in plain:
            head, tail = text[max(0, a - REACH):a], text[b:b + REACH]
            if any(x < b + REACH and y > a - REACH and (x, y) != (a, b) for x, y, _ in plain):
                continue
            value = rewritten(kind, text[a:b], zlib.crc32(text[a:b].encode()))
            out.append((head + value + tail, len(head), len(head) + len(value), kind))
            if kind == "email":  # "more at example.com" names a site, not a person
                out.append((f"{head}at {text[a:b].split('@')[1]}{tail}", 0, 0, ""))
        out += [(text[r[0][0]:r[-1][1]], 0, 0, "") for r in regions(text, [p[:2] for p in plain])]
    if out:
        yield pd.DataFrame(out, columns=["text", "lo", "hi", "kind"])


def fit(docs: DataFrame, most: int = TRAINING_REGIONS) -> np.ndarray:
    """Train on at most ``most`` regions with and as many without personal data, those with the
    lowest hashes."""
    found = tasks.stored(tasks.map_batches(docs.select("text"), _examples, "text string, lo int, hi int, kind string"),
                         "regions")
    rows = [r for part in ("kind != ''", "kind = ''")
            for r in found.where(part).orderBy(F.xxhash64("text"), "text", "lo").limit(most).collect()]
    rows.sort(key=lambda r: zlib.crc32(r["text"].encode("utf-8", "replace")))
    return train([(r["text"], [(r["lo"], r["hi"], r["kind"])] if r["kind"] else []) for r in rows])


def find(text: str | None, weights: np.ndarray) -> tuple[dict, list[tuple[str, int, int]]]:
    """Plain spans by kind, and all spans with those of the random field added."""
    text = text if isinstance(text, str) else ""
    plain = plain_spans(text)
    spans = [(k, a, b) for k in KINDS for a, b in plain[k]]
    for words in regions(text, [s[1:] for s in spans]):
        spans += decode(text, words, weights)
    return plain, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the plain spans by kind as arrays of (start, end) code
    points, and ``spans`` as an array of (kind, start, end) with those the random field adds.

    Missing texts hold nothing; every row gives a row, also without an id or with a repeated
    one. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    weights = fit(docs)

    def work(batch: pd.DataFrame):
        found = [find(t, weights) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["id"],
                            **{k: [[{"start": a, "end": b} for a, b in p[k]] for p, _ in found] for k in KINDS},
                            "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for _, s in found]})

    place = "start: bigint, end: bigint"
    return tasks.map_batches(docs, work, "doc_id bigint, " + ", ".join(f"{k} array<struct<{place}>>" for k in KINDS)
                             + f", spans array<struct<kind: string, {place}>>")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, other columns as they
    were. Where spans overlap, one replacement stands for all of them."""
    weights = fit(docs.select(F.col(text_col).alias("text")))

    def masked(text):
        if not isinstance(text, str):
            return text
        out, end = [], 0
        for kind, a, b in sorted(find(text, weights)[1], key=lambda s: s[1]):
            if a >= end:
                out += [text[end:a], f"<{kind.upper()}>"]
            end = max(end, b)
        return "".join(out) + text[end:]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index(text_col)
        texts = pa.array([masked(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
        return batch.set_column(at, batch.schema.field(at), texts)

    return tasks.map_rows(docs, work)
