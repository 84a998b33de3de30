"""Corpus operators against brute force, the tokenizer library and exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import struct
import zlib

import numpy as np
import pytest
import zstandard
from brickyard.llm import (archives, contamination, embeddings, language, licenses, near_duplicates,
                           passages, pieces, shards, token_lengths)
from brickyard.llm.common import plain_words, spaced_words

WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents() -> list[tuple[int | None, str | None, str | None]]:
    """Near copies, exact copies, repeated ids, a null, empty and one-word texts."""
    rows = [(i, sentence(i, 60), "x") for i in range(10)]
    rows += [(20 + i, sentence(1, 60 - i), "x") for i in range(25)]
    rows += [(60 + i, sentence(2, 60), None) for i in range(5)]
    return rows + [(70, None, "x"), (71, "", "x"), (72, " \n", None), (73, "One", "x"), (74, "one", "x"),
                   (75, "日本語 🤦 é", "x"), (3, sentence(3, 60), "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), "doc_id long, text string, id string")


def linked(sets: list[tuple[int, set]], similar) -> dict[int, int]:
    """Smallest reachable id of each id, from all pairs."""
    low = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if low[j] < low[i] and similar(a, b):
                    low[i], changed = low[j], True
    return low


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, width):
    def grams(text):
        words = spaced_words(text)
        size = min(width, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = [(i, grams(t)) for i, t, _ in documents()]
    low = linked(sets, lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b))
    found = near_duplicates.near_duplicates(docs, width=width).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(s), low[i], low[i] == i) for i, s in sets)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_encoder_keeps_a_bounded_number_of_words():
    encoder = pieces.PieceEncoder(pieces.default_model())
    for start in range(0, 700_000, 50_000):
        encoder.encode_packed([" ".join(map(str, range(start, start + 50_000)))])
        assert sum(map(len, encoder.known)) < 4_000_000


def test_encoding_equals_the_library(docs):
    model = pieces.default_model()
    encoder = pieces.PieceEncoder(model)
    rng = random.Random(5)
    texts = ["", " ", "  a  b ", "▁x▁", "aaaaaaaaaaa", "<s></s><0x0A>", "a\x00b\n\n\t", "日本語 🤦🏽‍♀️"]
    texts += ["".join(rng.choices("abinge  thro\n1=-é", k=rng.randint(1, 300))) for _ in range(500)]
    expected = encoder.model.encode(texts, add_bos=True, add_eos=True)
    assert encoder.encode(texts) == expected
    clashing = docs.where("doc_id >= 70").selectExpr("*", "1 as encoding", "'old' as decoded")
    for row in pieces.encode_decode(clashing, model).collect():
        text = {i: t for i, t, _ in documents()}[row.doc_id] or ""
        assert row.ids == encoder.model.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == encoder.model.decode(row.ids)
        assert row.encoding == 1
    for row in pieces.encoding_digests(docs, model).select("doc_id", "text", "encoding.*").collect():
        ids = encoder.model.encode(row.text or "", add_bos=True, add_eos=True)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(row)[2:] == (len(ids), hashlib.sha256(packed).hexdigest(),
                                  hashlib.sha256(encoder.model.decode(ids).encode()).hexdigest())
    assert pieces.encode_decode(docs.limit(0), model).count() == 0


def test_texts_without_spaces_take_time_in_proportion():
    encoder = pieces.PieceEncoder(pieces.default_model())
    rng = random.Random(6)
    kanji = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(100_000))
    kana = "".join(chr(rng.randrange(0x3041, 0x3096)) for _ in range(20_000))
    assert encoder.encode([kanji, kana]) == encoder.model.encode([kanji, kana], add_bos=True, add_eos=True)


def test_contamination_finds_all_windows(spark, docs):
    items = [(1, sentence(1, 60)), (2, "W1 w2, w3"), (3, None), (None, sentence(2, 12)), (1, sentence(1, 60))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("text", contamination.matches(table, docs["text"]).alias("m")).collect()
    for row in found:
        words = plain_words(row.text)
        hit, want = set(), set()
        for m in row.m:
            hit |= set(range(m.start, m.start + m.length))
        for _, item in items:
            test = plain_words(item)
            n = min(10, len(test))
            windows = {tuple(test[i:i + n]) for i in range(len(test) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i:i + n]) in windows:
                    want |= set(range(i, i + n))
        assert hit == want


def test_repeated_passages_are_cut_once(spark):
    shared = sentence(1, 55)
    rows = [(1, f"{sentence(2, 30)}\n{shared}"), (2, f"{shared}\n{sentence(3, 30)}"), (3, None), (4, ""),
            (2, f"{shared}\n{sentence(3, 30)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = passages.without_repeats(spark, docs, "").collect()
    assert sorted(kept, key=str) == sorted(
        [(1, rows[0][1]), (2, sentence(3, 30)), (2, sentence(3, 30)), (3, None), (4, "")], key=str)


def test_shards_are_even_and_keep_copies_together(docs):
    rows = shards.balanced_shards(docs, shards=4).collect()
    texts = {i: t or "" for i, t, _ in documents()}
    sizes = []
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert sum(sizes) == len(texts) + 1 and max(sizes) - min(sizes) <= 1
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()))
    assert shards.balanced_shards(docs.limit(0)).count() == 0


def test_shared_runs_are_cut_wherever_lines_break(spark):
    """A passage inside longer lines, over short lines, and at 50 and 49 words."""
    long, wrapped, least, short = sentence(1, 61), sentence(2, 80).split(), sentence(3, 50), sentence(4, 49)
    lines = "\n".join(" ".join(wrapped[i:i + 8]) for i in range(0, 80, 8))
    own = [sentence(100 + i, 40) for i in range(12)]
    rows = [(1, f"{own[0]} {long} {own[1]}"), (2, f"{own[2]} {long.upper()} {own[3]}\nend"),
            (3, f"{own[4]}\n{lines}\n{own[5]}"), (4, f"{own[6]}\n{' '.join(wrapped)} {own[7]}"),
            (5, f"{least} {own[8]} {short}"), (6, f"{own[9]} {least}"), (7, f"{own[10]} {short} {own[11]}"),
            (2, f"{own[2]} {long.upper()} {own[3]}\nend"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = dict(rows) | {2: f"{own[2]} {own[3]}\nend", 4: f"{own[6]}\n{own[7]}", 6: own[9]}
    kept = passages.without_repeats(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(((i, want[i]) for i, _ in rows), key=str)
    found = passages.repeated_passages(docs.distinct()).collect()
    assert {(r.doc_id, r.line, r.kept, r.passage) for r in found} == {
        (1, 0, True, long), (2, 0, False, long.upper()), (3, 1, True, lines), (4, 1, False, " ".join(wrapped)),
        (5, 0, True, least), (6, 0, False, least)}
    assert len({r.passage_id for r in found}) == 3


@pytest.mark.parametrize("large", [0, 10_000])
def test_only_copies_at_a_shard_end_are_parted(spark, large):
    """Groups of five copies, single texts and, in one case, a text that fills several shards."""
    texts = [f"group {i // 5}" for i in range(10_000)] + [f"single {i}" for i in range(10_000)] + ["large"] * large
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {}
    for r in shards.balanced_shards(docs, shards=40).collect():
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(s) > 1 for text, s in places.items() if text != "large") <= 39


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcde ", "bb": "cdefg ", "cc": "жзийк "}
    rng = random.Random(3)
    rows = [("".join(rng.choices(letters, k=80)), name) for name, letters in alphabets.items() for _ in range(40)]
    trees = language.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = [("".join(rng.choices(letters, k=60)), name) for name, letters in alphabets.items() for _ in range(20)]
    tests += [(None, "und"), ("", "und"), ("12 -", "und")]
    found = language.identify(spark.createDataFrame(tests, "text string, score string"), trees).collect()
    want = dict(tests)
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == want[r.text] for r in found)


def test_texts_in_no_learned_language_are_left_out(spark):
    """Made-up languages; the texts without a label are in unknown letters or any letters."""
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("abcde " if i % 2 else "cdefg ", k=80)), "ab"[i % 2]) for i in range(200)]
    rows += [(200, "".join(rng.choices("жзийк ", k=80)), None), (201, None, None), (202, "12 -", None),
             (203, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=80)), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, language.with_language(spark, docs, "").collect())) == rows[:200]


def test_all_labelled_texts_are_learned_from_and_set_the_limit(spark):
    """Made-up texts, far more of them than a model of this size would need."""
    docs = spark.createDataFrame([(f"{'ab' * 5}{i:04}", "xx") for i in range(6_000)], "text string, lang string")
    trees = language.train(docs)
    assert trees["xx"].levels[0][1].sum() == 6_000 * 14
    seldom = docs.union(spark.createDataFrame([("жзийк" * 4, "xx")] * 90, docs.schema))
    odd = spark.createDataFrame([("жзийк" * 4, "xx")], docs.schema)
    bits = language.code_limit(odd, trees)
    assert language.code_limit(seldom, trees) == pytest.approx(bits)
    assert language.code_limit(docs, trees) < bits / 2


def test_code_lengths_sum_to_a_probability():
    tree = language.ContextTree(*np.unique(language.byte_runs(["abracadabra", "banana"]), return_counts=True))
    context = int.from_bytes(b"\0an") << 8
    grams = np.arange(256, dtype=np.uint32) + np.uint32(context)
    assert np.exp2(-tree.code_lengths(grams)).sum() <= 1.0


def test_length_histogram(spark):
    lengths = [2, 2, 5, 3000, 3000, 9000]
    rows = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert len(rows) == 4
    for r in rows:
        assert r.longer == sum(n > r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.lost_tokens == sum(lengths) - r.truncated_tokens


def test_licence_phrases_and_notices(spark):
    texts = ["The MIT License. mit-license", "summit license", None, "",
             "x\n" + licenses.TEMPLATES["bsd"].replace("source", "code"), "CC BY CC by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
            for r in licenses.scan(docs).collect()}
    assert rows == {0: (2, 1, 3, "mit", "mit"), 1: (0, None, None, "", ""), 2: (0, None, None, "", ""),
                    3: (0, None, None, "", ""), 4: (0, None, None, "", "bsd"), 5: (2, 0, 2, "cc-by", "cc-by")}


def test_phrase_places_equal_plain_search():
    rng = random.Random(9)
    phrases = {"a b": "x", "b a b": "y", "cc": "z"}
    for n in (0, 1, 5, 400):
        words = rng.choices([b"a", b"b", b"cc", "é".encode()], k=n)
        expected = [(i, label) for phrase, label in phrases.items() for i in range(n)
                    if words[i:i + phrase.count(" ") + 1] == phrase.encode().split()]
        assert licenses.phrase_places(words, phrases) == expected
    assert len(licenses.phrase_places([b"cc", b"by"] * 200_000, {"cc by": "cc-by"})) == 200_000


def test_wrapped_licence_notices(spark):
    """Notices with the line breaks they are usually published with, and one text that only scatters the words."""
    notices = {
        "apache": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at""",
        "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
        "cc-by": """This work is licensed under the Creative Commons
Attribution 4.0 International License.""",
        "gpl": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""",
        "mpl": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""}
    texts = {label: f"{sentence(1, 40)}\n\n{notice}\n\n{sentence(2, 40)}" for label, notice in notices.items()}
    texts[""] = f"\n{sentence(3, 40)}\n".join(licenses.TEMPLATES["bsd"].split())
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    rows = {r.doc_id: r.labels for r in licenses.scan(docs, phrases={}).collect()}
    assert rows == dict(enumerate(texts))


def test_archives_return_every_page(spark):
    long, short = "é" * 600, "short"
    pages = [(1, "http://a", long), (2, None, long), (3, "http://c\r\nX: y", short), (4, "", short), (5, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = archives.write_archives(table)
    found = {r.page_id: r for r in archives.read_archives(written).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(r.payload is None or r.payload == (dict((p[0], p[2]) for p in pages)[i] or "").encode()
               for i, r in found.items())
    content = bytes(written.first().content)
    with pytest.raises(Exception):
        list(archives.frames(content[:-3]))
    with pytest.raises(ValueError):
        archives.parse(archives.record(1, "u", b"abc", "0" * 40, None))


def test_archives_of_other_writers(spark):
    """Made-up records in the ways of other writers: other header case, base 32, a compressed dictionary."""
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:8\r\n\r\nsoftware\r\n\r\n"
    body = b"HTTP/1.1 200 OK\r\n\r\n<p>hi</p>"
    digest = base64.b32encode(hashlib.sha1(b"<p>hi</p>").digest())
    page = (b"WARC/1.1\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:" + digest
            + b"\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n")
    words = b"WARC/1.1 Content-Length"
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words))
    packed = zstandard.compress(words)
    front = struct.pack("<II", archives.MAGIC, len(packed)) + packed
    plain = zstandard.compress(info) + zstandard.compress(page)
    for content in (front + packer.compress(info) + packer.compress(page), plain):
        found = archives.read_archives(spark.createDataFrame([(content,)], "content binary")).collect()
        assert [(r.page_id, r.record_type, r.payload_bytes, bytes(r.payload)) for r in found] == [
            (None, "warcinfo", 8, b"software"), (None, "response", 9, b"<p>hi</p>")]
        assert found[1].payload_digest == hashlib.sha1(b"<p>hi</p>").hexdigest()


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 64))
    vectors = np.repeat(centres, 8, axis=0) + rng.standard_normal((240, 64)) * 0.27
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(300, rows[4][1], 0), (301, rows[4][1], None), (302, None, 0), (303, [0.0] * 64, 0),
             (304, [float("nan")] * 64, 0), (305, [None] + [1.0] * 63, 0), (306, [1.0], 0)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    good = [(i, (np.array(v) / np.linalg.norm(v), label)) for i, v, label in rows if i <= 300]
    near = lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.93
    low = linked(good, near)
    links = {i: sum(near(a, b) for j, b in good if j != i) for i, a in good}
    assert sum(links.values()) > 100
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {
        i: (links.get(i, 0), low.get(i, i)) for i, _, _ in rows}
