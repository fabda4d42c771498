"""The corpus operators on small made-up texts, against brute force, round trips or labels."""

from __future__ import annotations

import datetime
import hashlib
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablecare import session
from tablecare.llm import (components, decontamination, importance_resampling, licence_digests, maxent_lm,
                           near_duplicates, personal_data, phrase_fingerprints, piece_transducer,
                           repeated_passages, token_files)

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("", "n", "rd", "st", "lla", "mek")]
SCHEMA = "doc_id long, text string, id string, key string, spans string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + (". " if draw.random() < 0.1 else "") for _ in range(words)).strip()


def texts() -> dict[int | None, str | None]:
    base = prose(1, 300)
    edited = base.split(" ")
    edited[50] = "other"
    out = {1: base, 2: base, 3: " ".join(edited), 4: prose(2, 300), 5: None, 6: "", 7: "one two",
           8: "one two", 9: prose(3, 120) + " " + base[400:900], 10: "x" * 700, 11: "\n \n  tab\t  end ",
           12: prose(4, 4000), 13: "naïve café 日本語 🙂 " * 30}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def word_sets() -> dict[int, set]:
    out = {}
    for i, text in texts().items():
        words = (text or "").replace("\t", " ").replace("\n", " ").lower().split(" ")
        words = [w for w in words if w]
        out[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


@pytest.mark.parametrize("block_rows", [2, 4096])
def test_near_duplicates_match_brute_force(docs, block_rows):
    found = rows(near_duplicates.near_duplicate_groups(docs, block_rows=block_rows))
    sets = word_sets()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i for i, r in found.items() if r["kept"]} == {i for i in group if group[i] == i}


def test_large_group_around_the_threshold(spark):
    """Copies with so many edits that some pairs pass and others do not."""
    base, data = prose(5, 120).split(" "), []
    for i in range(60):
        own = list(base)
        for at in random.Random(i).sample(range(len(own)), 3):
            own[at] = f"edit{i}"
        data.append((i, " ".join(own)))
    sets = {i: {tuple(t.lower().split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in data}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(data, "doc_id long, text string"), block_rows=16)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group


def test_one_document_of_each_group_and_id_stays(spark):
    data = [(1, "a b c d e f", 1), (1, "a b c d e f", 1), (2, "a b c d e f", 2), (None, "a b c d e f", 3), (4, None, 4)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(data, "doc_id long, text string, id long"))
    assert sorted(r["id"] for r in kept.collect()) == [1, 3, 4]
    assert kept.columns == ["doc_id", "text", "id"]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("large_group", [0, 20_000])
def test_repeated_passages_match_brute_force(docs, large_group):
    found = rows(repeated_passages.remove_repeated_passages(docs, large_group=large_group))
    data = {i: (t or "").encode() for i, t in texts().items()}
    seen = Counter(b[s:s + 200] for b in data.values() for s in range(len(b) - 199))
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - 199):
            if seen[b[s:s + 200]] > 1:
                gone[s:s + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        runs = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(b), int(gone.sum()), runs)
        assert bytes(row["kept"]) == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_fingerprints_compare_with_the_next_document(docs):
    found = rows(phrase_fingerprints.compare_with_edits(docs))
    ids, all_texts = sorted(texts()), texts()
    for at, i in enumerate(ids):
        own, following = all_texts[i] or "", all_texts[ids[(at + 1) % len(ids)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        a, b = phrase_fingerprints.fingerprint(own), phrase_fingerprints.fingerprint(edited)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["fingerprint"] == phrase_fingerprints.as_text(a)
        assert found[i]["edited_fingerprint"] == phrase_fingerprints.as_text(b)
        assert found[i]["near_edited"] == phrase_fingerprints.likeness(a, b)
    assert found[1]["near_next"] == 1.0 and found[3]["near_next"] < found[2]["near_next"]
    assert phrase_fingerprints.from_text(found[1]["fingerprint"]).tolist() == sorted(
        phrase_fingerprints.from_text(found[1]["fingerprint"]).tolist())


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    folder = session.new_run_folder(spark, "token-files")
    token_files.write_token_files(docs, folder, path)
    found, start = rows(token_files.read_token_files(spark, folder)), 0
    for i, text in sorted(texts().items()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i]["ids"], found[i]["start"], found[i]["n_tokens"]) == (ids, start, len(ids))
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_document(spark, folder, 7) == found[7]["ids"]


def test_token_ids_are_those_of_the_tokenizer():
    """Texts that hold the string of a special token included."""
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    samples = ["<|endoftext|>", "a <|endoftext|> b", "one two<|endoftext|>", "<|endoftext", "one  two", "", " x", prose(8, 50)]
    encoder, plain = token_files.Encoder.of(path), Tokenizer.from_file(path)
    assert [np.frombuffer(b, encoder.kind).tolist() for b in encoder.encode(samples)] \
        == [plain.encode(t, add_special_tokens=False).ids for t in samples]


def test_personal_data(spark, docs):
    # Made-up addresses and numbers.
    text = ("mail a.b@mail.example.com or call +1 (625) 555-0196 now, host 10.0.0.255 not 10.0.0.256, "
            "card 4111 1111 1111 1111 not 4111 1111 1111 1112")
    plain = {k: [text[a:b] for a, b in v] for k, v in personal_data.plain_spans(text).items()}
    assert plain == {"email": ["a.b@mail.example.com"], "ip": ["10.0.0.255"], "phone": ["+1 (625) 555-0196"],
                     "card": ["4111 1111 1111 1111"]}
    many = [(i, f"{prose(i, 12)} +1 ({200 + i}) 555-{1000 + 7 * i} {prose(i + 500, 12)}") for i in range(80)]
    weights = personal_data.fit(spark.createDataFrame(many, "doc_id long, text string"))
    assert personal_data.find("please call (625) 555-0196 today", weights)[1] == [("phone", 12, 26)]
    assert personal_data.find(prose(9, 200), weights)[1] == []
    found = rows(personal_data.find_personal_data(docs))
    assert set(found) == set(texts()) and all(r["spans"] == [] for r in found.values())
    masked = personal_data.mask_personal_data(spark.createDataFrame([(1, many[0][1]), (2, None)], "doc_id long, text string"))
    assert "<PHONE>" in rows(masked)[1]["text"] and rows(masked)[2]["text"] is None


def test_personal_data_in_other_forms(spark):
    # Made-up addresses and numbers.
    forms = ["ann{0}.lee@mail{0}.example.com", "+33 6 {1} {2} 56 78", "10.{0}.0.5"]
    many = [(i, f"{prose(i, 12)} {forms[i % 3].format(i, 10 + i % 80, 90 - i % 70)} {prose(i + 500, 12)}") for i in range(240)]
    weights = personal_data.fit(spark.createDataFrame(many, "doc_id long, text string"))
    for kind, value in (("email", "john.doe at example.com"), ("phone", "06 12 34 56 78"), ("ip", "10[.]0[.]0[.]5")):
        text = f"{prose(31, 9)} {value} {prose(32, 9)}"
        assert [(k, text[a:b]) for k, a, b in personal_data.find(text, weights)[1]] == [(kind, value)]
    assert personal_data.find(f"{prose(33, 9)} more at example.com {prose(34, 9)}", weights)[1] == []


def test_long_rows_of_marks_take_no_time():
    """Made-up tables of contents and the like; each must take a small part of a second."""
    weights = np.ones((personal_data.FEATURES, len(personal_data.KINDS)))
    start = time.process_time()
    for text in ("Introduction at " + "." * 10_000 + " 123 Next chapter", "see you at 1.1.1" + "." * 10_000,
                 "Introduction at " + "." * 44 + " 123 Next", "a at b" * 2000, "x@" * 5000 + " 1234567"):
        personal_data.find(text, weights)
    assert time.process_time() - start < 2


def test_masking_leaves_other_columns_alone(spark):
    """An id that no double holds beside a missing one, and a time far ahead; the number is made up."""
    docs = spark.createDataFrame([(9007199254740993, "call +49 170 1234567 now", datetime.datetime(9999, 12, 31)), (None, None, None)],
                                 "doc_id long, text string, seen timestamp_ntz")
    got = {tuple(r) for r in personal_data.mask_personal_data(docs).collect()}
    assert got == {(9007199254740993, "call <PHONE> now", datetime.datetime(9999, 12, 31)), (None, None, None)}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = importance_resampling.selected_documents(docs, labels)
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect()}


def test_licences(spark):
    mit = licence_digests.licence_texts.MIT
    data = [(1, "Copyright (c) 2020 Some Author\n\n" + mit.upper().replace("LICENSE", "LICENCE")), (2, None), (3, ""),
            (4, "some text\n  released under the MIT licence!\nmore"), (5, "no licence here")]
    found = licence_digests.find_licences(spark.createDataFrame(data, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["licence"], r["scope"]) for r in found.collect()) == [
        (1, "MIT", "document"), (4, "MIT", "line")]


def test_licence_lines_of_marks_are_not_looked_up(spark, capsys):
    data = [(i, "---\n}\n***\n" * 50) for i in range(20)] + [(99, "---\nreleased under the MIT license\n---\nmore")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    marks = [("odd", "notice", "--- ***"), *licence_digests.licence_texts.known()]
    found = licence_digests.find_licences(docs, known=marks)
    assert [(r["doc_id"], r["licence"], r["n_found"]) for r in found.collect()] == [(99, "MIT", 1)]
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_full_licence_texts(spark):
    folder = os.path.join(os.path.dirname(licence_digests.__file__), "licences")
    full = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            full[name.removesuffix(".txt")] = file.read()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0",
            "Unlicense"} <= set(full)
    names = sorted(full)
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2020, Some Author\nAll rights reserved.\n\n" + full["BSD-3-Clause"]
    short = full["Apache-2.0"].split("APPENDIX")[0]
    data = [*enumerate(full[n] for n in names), (100, bsd), (101, short), (102, " ".join(full["GPL-3.0-only"].split()))]
    found = licence_digests.find_licences(spark.createDataFrame(data, "doc_id long, text string"))
    assert {r["doc_id"]: r["licence"] for r in found.where("scope = 'document'").collect()} == {
        **dict(enumerate(names)), 100: "BSD-3-Clause", 101: "Apache-2.0", 102: "GPL-3.0-only"}


def test_language_model(docs):
    found = rows(maxent_lm.score_documents(docs, updates=5, group_bytes=3000))
    words = {i: (t or "").replace("\t", " ").replace("\n", " ").lower().split(" ") for i, t in texts().items()}
    words = {i: [w for w in ws if w] + [None] for i, ws in words.items()}
    known = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total, types = sum(known.values()), len(known)
    for i, ws in words.items():
        base = sum(np.log10((known[w] + 0.5) / (total + 0.5 * (types + 1))) for w in ws)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (len(ws), total)
        assert found[i]["n_known"] == sum(known[w] > 0 for w in ws)
        assert found[i]["score"] < 0


def test_language_model_is_a_distribution():
    weights = np.random.default_rng(1).normal(size=(maxent_lm.BIASES + 100, maxent_lm.WIDTH)).astype(np.float32)
    leaves = np.arange(maxent_lm.LEAVES)
    for word in (0, 12345):
        contexts = np.full((3, len(leaves)), word, np.uint64)
        assert (10 ** maxent_lm.log_probabilities(weights, leaves, contexts)).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_counts_match_brute_force():
    draw = np.random.default_rng(2)
    weights = draw.normal(size=(maxent_lm.BIASES + 30, maxent_lm.WIDTH)).astype(np.float32)
    leaves, contexts = draw.integers(0, 4096, 500), draw.integers(0, 9, (3, 500)).astype(np.uint64)
    seen, expected = np.zeros_like(weights), np.zeros_like(weights)
    maxent_lm.add_counts(seen, expected, weights, leaves, contexts)
    slow_seen, slow_expected = np.zeros(weights.shape), np.zeros(weights.shape)
    for i, leaf in enumerate(leaves):
        for kind, outcome in ((0, leaf // 256), (1 + leaf // 256, leaf // 16 % 16), (17 + leaf // 16, leaf % 16)):
            rows = maxent_lm.table_rows(contexts[:, i:i + 1], np.array([kind]), len(weights))[:, 0]
            chance = np.exp(weights[rows].sum(axis=0))
            for row in rows[1:]:
                slow_seen[row, outcome] += 1
                slow_expected[row] += chance / chance.sum()
    assert np.array_equal(seen, slow_seen)
    assert np.allclose(expected, slow_expected, atol=1e-3)


def test_counts_travel_exactly_and_small():
    draw = np.random.default_rng(3)
    seen = draw.integers(0, 200, (5, 256)).astype(np.float32)
    seen[0, 0] = 1 << 20
    expected = draw.random((5, 256), np.float32)
    records = maxent_lm.packed(seen, expected)
    assert (maxent_lm.unpacked(records) == np.hstack([seen, expected])).all()
    assert len(zlib.compress(records[1], 1)) < 0.75 * len(zlib.compress(np.hstack([seen, expected])[1].tobytes(), 0))


def test_words_of_a_group_come_once():
    parts = [pd.DataFrame({"part": p, "text": ["one two", "two three"]}) for p in ([1, 1], [1, 2], [2, 2])]
    found = pd.concat(maxent_lm._group_words(parts))
    assert found.groupby("part").size().to_dict() == {1: 3, 2: 3} and not found.duplicated().any()


def test_language_model_learns_word_pairs(spark):
    """Every second word follows from the word before it."""
    follows = {w: WORDS[(i * 7 + 3) % len(WORDS)] for i, w in enumerate(WORDS)}
    data = []
    for i in range(400):
        draw = random.Random(i)
        words = []
        for _ in range(60):
            first = draw.choice(WORDS)
            words += [first, follows[first]]
        data.append((i, " ".join(words)))
    docs = spark.createDataFrame(data, "doc_id long, text string")
    held = [r for r in maxent_lm.score_documents(docs).collect() if r["held_out"]]
    tokens = sum(r["n_tokens"] for r in held)
    base, score = (sum(r[c] for r in held) / tokens for c in ("base_score", "score"))
    assert base < -1.6  # 48 words, all equally frequent
    assert score > -1.2  # every other word is certain: -0.84 at best


def test_pieces_equal_the_merges(docs):
    import sentencepiece

    path = piece_transducer.default_model()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = rows(piece_transducer.encode_documents(docs, path))
    for i, text in texts().items():
        assert found[i]["pieces"] == model.encode(text or "")
        assert found[i]["round_trip"]


def test_benchmark_leaks(spark):
    item = "A train leaves Paris at 9 am and travels 120 km in 3 hours before it meets Anna at the old station"
    other = item.replace("120", "450").replace("Anna", "Boris").replace("9", "7")
    data = [(1, prose(1, 50) + "\n" + item), (2, prose(2, 50) + "\n" + other + " " + prose(3, 9)), (3, prose(4, 90)), (4, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).where("leaked").collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 7), (2, 7)]
    assert sorted(rows(decontamination.without_benchmark_leaks(docs, benchmark))) == [3, 4]


def leaks(spark, item: str, copies: dict[int, str]) -> set[int]:
    """The ids of copies, each put between other words, in which the item is found."""
    data = [(i, f"{prose(i, 40)}\n{copy}\n{prose(i + 50, 40)}") for i, copy in copies.items()]
    found = decontamination.benchmark_matches(spark.createDataFrame(data, "doc_id long, text string"),
                                              spark.createDataFrame([(7, item)], "item_id long, text string"))
    return {r["doc_id"] for r in found.where("leaked").collect()}


def test_benchmark_leaks_with_words_put_in_or_left_out(spark):
    words = [f"{w}{i}x" for i, w in enumerate(prose(20, 30).replace(".", "").split())]
    longer, shorter = words[:15] + ["extra"] + words[15:], words[:14] + words[15:]
    few = words[:12]
    copies = {1: longer, 2: shorter, 3: few}
    assert leaks(spark, " ".join(words), {i: " ".join(c) for i, c in copies.items()}) == {1, 2}
    named = words[:15] + ["Anna"] + words[15:]
    assert leaks(spark, " ".join(named), {1: " ".join(named).replace("Anna", "Mary Ann")}) == {1}


def test_benchmark_leaks_with_one_deviating_value(spark):
    head, tail = prose(21, 14).replace(".", ""), prose(22, 14).replace(".", "")
    item = f"{head} 3 lots and 5 more {tail} then 3 again"
    copies = {1: item.replace("then 3", "then 8"), 2: item.replace("3", "4").replace("5", "4"), 3: item.replace("3", "6")}
    assert leaks(spark, item, copies) == {1, 2, 3}


def test_short_benchmark_items_match_brute_force(spark):
    items = {1: "What is the capital of France?", 2: "Yes", 3: "3 4 5 6 7 8 9 10 11 12", 4: "Name two rivers", 5: "?", 6: ""}
    texts = {1: "what is the capital of France", 2: prose(1, 30) + " What is the capital of France? Yes", 3: "yes!",
             4: "Yes and no", 5: "What is the capital of Peru?", 6: prose(2, 9) + " 3 4 5 6 7 8 9 10 11 12 13", 7: None,
             8: "name two rivers", 9: "3 4 5 6", 10: "the capital of France? What is", 11: "Please name two rivers"}
    found = decontamination.benchmark_matches(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                              spark.createDataFrame(list(items.items()), "item_id long, text string"))

    def words(text):
        return [w.strip("?!.") or w for w in (text or "").lower().split()]

    expected = {(d, i) for d, text in texts.items() for i, item in items.items() if (own := words(item))
                and (words(text) == own if len(own) < 4 else f" {' '.join(own)} " in f" {' '.join(words(text))} ")}
    assert {(r["doc_id"], r["item_id"]) for r in found.where("leaked").collect()} == expected
    assert {(1, 1), (2, 1), (3, 2), (6, 3), (8, 4)} == expected


def test_quality_selection(spark):
    good = [(i, prose(i, 80)) for i in range(300)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(i, 80).split())) for i in range(300, 400)]
    docs = spark.createDataFrame(good + bad + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)] + [(1, None, 0)],
                                   "doc_id long, quality int, toxic int")
    found = rows(importance_resampling.select_documents(docs, labels))
    unseen = [r for i, r in found.items() if i % 2 and i != 999]
    assert np.mean([r["selected"] == (r["doc_id"] < 300) for r in unseen]) > 0.97
    kept = importance_resampling.selected_documents(docs, labels)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["selected"]}


def test_counting_features_takes_little_memory():
    batch = pd.DataFrame({"id": range(60), "text": [" ".join(f"word{i % 977}" for i in range(6000))] * 60})
    count = importance_resampling._count(np.arange(3))
    list(count([batch]))  # fills the tables that all later calls share
    tracemalloc.start()
    try:
        list(count([batch]))
        assert tracemalloc.get_traced_memory()[1] < 25 << 20
    finally:
        tracemalloc.stop()


def test_quality_selection_keeps_clean_documents_whatever_is_labelled(spark):
    data = [(i, prose(i, 80) if i < 360 else " ".join(w.upper() + "!!" for w in prose(i, 80).split())) for i in range(400)]
    labels = [(i, 1, 0) for i in range(30)] + [(i, 0, 0) for i in range(360, 390)]
    found = rows(importance_resampling.select_documents(
        spark.createDataFrame(data, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert np.mean([found[i]["selected"] for i in range(360)]) > 0.95
    assert np.mean([found[i]["selected"] for i in range(360, 400)]) < 0.1


def test_quality_selection_knows_word_order(spark):
    phrases = [" ".join(WORDS[i:i + 4]) for i in range(0, 48, 4)]
    data = []
    for i in range(300):
        draw = random.Random(i)
        words = " ".join(draw.choice(phrases) for _ in range(20)).split()
        if i % 2:
            draw.shuffle(words)
        data.append((i, " ".join(words)))
    found = rows(importance_resampling.select_documents(
        spark.createDataFrame(data, "doc_id long, text string"),
        spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")))
    assert np.mean([found[i]["selected"] == (i % 2 == 0) for i in range(100, 300)]) > 0.95


def test_empty_tables_give_no_rows(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    folder = session.new_run_folder(spark, "token-files")
    token_files.write_token_files(empty, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for df in (near_duplicates.near_duplicate_groups(empty), repeated_passages.remove_repeated_passages(empty),
               phrase_fingerprints.compare_with_edits(empty), personal_data.find_personal_data(empty),
               licence_digests.find_licences(empty), maxent_lm.score_documents(empty),
               piece_transducer.encode_documents(empty, piece_transducer.default_model()),
               decontamination.benchmark_matches(empty, items), importance_resampling.select_documents(empty, labels),
               token_files.read_token_files(spark, folder)):
        assert df.collect() == []


def test_path_search_ends_with_the_text():
    transducer = piece_transducer.Transducer(piece_transducer.default_model())
    word = max((t for t in transducer.ids if t.isalpha()), key=len)
    assert transducer.shortest_path(word) == [word]
    assert set(transducer.steps) == {""}  # no start within the word was looked at
