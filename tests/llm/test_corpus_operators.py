"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logmend.llm import (bpe, components, exact_dedup, licences, mixing, pii, sharding, simhash,
                         substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, source string, shard string, size string"


def _texts() -> list[str | None]:
    """Invented texts: copies, near copies, a shared passage, blanks and a long one."""
    rng = random.Random(7)
    words = lambda n: " ".join(rng.choice("lorem ipsum dolor sit amet elit sed do".split())
                               + str(rng.randrange(40)) for _ in range(n))
    passage, long = words(60), words(3000)
    texts = [None, "", "  \n", "one", "one two", long, long, long + " end", passage,
             "before " + passage + "\tafter", passage.upper()]
    texts += [words(rng.randrange(1, 200)) for _ in range(40)]
    texts += [t + "\n" + passage for t in texts[-5:]] + [texts[20]] * 12
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, None if i % 7 == 0 else f"s{i % 4}", "x", "y")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("digest", [F.xxhash64, lambda *c: F.xxhash64(*c) % 3])
def test_identical_texts_form_groups_even_if_digests_collide(docs, texts, digest):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    got = exact_dedup.find_duplicates(docs, block_bytes=64, digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in got)


def test_of_repeated_rows_one_is_kept(spark, docs):
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)],
                                  "doc_id long, text string")
    got = exact_dedup.find_duplicates(twice).collect()
    assert sorted((r.group_size, r.kept) for r in got) == [(1, True), (3, False), (3, False), (3, True)]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_links_connect_what_all_pairs_would(spark, distance):
    rng = random.Random(distance)
    words = {0, (1 << 64) - 1}
    for _ in range(30):  # chains of words a few bits apart
        word = rng.getrandbits(64)
        for _ in range(8):
            words.add(word)
            for _ in range(rng.randrange(1, 5)):
                word ^= 1 << rng.randrange(64)
    words = np.array(sorted(words), np.uint64)
    near = np.bitwise_count(words[:, None] ^ words[None, :]) <= distance
    want = np.arange(len(words))
    for _ in words:
        want = np.where(near, want[None, :], len(words)).min(axis=1)
    frame = spark.createDataFrame([(int(w),) for w in words.view(np.int64)], "word long")
    got = {r.node: r.component for r in
           components.connected_components(simhash.near_links(frame, distance)).collect()}
    labels = [got.get(int(w), int(w)) for w in words.view(np.int64)]
    assert len(set(zip(labels, want.tolist()))) == len(set(labels)) == len(set(want.tolist()))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b\tC d\x0bA b C"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(5)]
    want = sum((sum(h >> b & 1 for h in hashes) > 2) << b for b in range(64))
    assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_near_duplicate_groups(docs, texts):
    got = {r.doc_id: r for r in simhash.find_near_duplicates(docs).collect()}
    assert set(got) == set(texts)
    assert got[1].fingerprint == "0" * 16 and got[7].component_id == 1
    assert got[19].component_id == got[16].component_id == 16


def test_copied_passages_are_removed_word_by_word(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = texts[i].encode().split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = (len(words), len(gone),
                   b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = substring_dedup.remove_copied_spans(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_shards_are_gapless_and_even(docs, texts):
    got = sharding.shard_documents(docs, 3).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert r.size == len(texts[r.doc_id].encode()) + 16
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(len(t.encode()) for t in texts.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest


def test_mix_meets_targets(docs, texts):
    marked, pieces = mixing.mix_sources(docs, block_words=8)
    taken = {r.row: r.words for r in pieces.groupBy("row").agg(F.sum("words").alias("words")).collect()}
    total = Counter()  # by (target, size) of the source
    for r in marked.collect():
        assert r.size == len(texts[r.doc_id].encode().split())
        assert taken.get(r.row, 0) <= 2 * r.size
        total[r.target, r.source_size] += taken.get(r.row, 0)
    assert all(abs(words - t) <= 16 and t <= 2 * s for (t, s), words in total.items())
    assert sum(t for t, _ in total) == pytest.approx(1.5 * sum(s for _, s in total))


def test_permutation_hits_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permute(index, np.full(size, size), np.full(size, 3))) == index.tolist()


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        model = bpe.ByteBpe(file.read())
    rng = random.Random(3)
    odd = ["<|endoftext|>a<|endoftext|>", "a" * 3000, "\x85 \xa0x\x1c", "日本語 ½ é", "it's I'LL"]
    odd += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2000)]))
                    for _ in range(40)) for _ in range(200)]
    for text, ids in zip(odd, model.encode(odd)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert model.decode(ids) == text
    for r in bpe.encode_documents(docs, path).collect():
        assert r.token_ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]


def test_personal_data_follows_the_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    right = {"email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m.split(".")),
             "phone": lambda m: 8 <= sum(c.isdigit() for c in m) <= 15}
    rng = random.Random(1)
    for _ in range(3000):  # made-up characters that the patterns care about
        text = "".join(rng.choice("ab@@..-+_ 0123456789()") for _ in range(50))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text)
                if right[k](m[0])]
        assert [s[:3] for s in pii.find_spans(text) if s[0] in patterns] == want


def test_checksums_and_context_decide():
    # Well-known test numbers, not real accounts.
    assert [s[0] for s in pii.find_spans("4111 1111 1111 1111")] == ["card"]
    assert pii.find_spans("4111 1111 1111 1112") == pii.find_spans(None) == []
    assert [s[0] for s in pii.find_spans("IBAN GB82 WEST 1234 5698 7654 32.")] == ["iban"]
    assert pii.find_spans("378282246310005") == []
    assert [s[0] for s in pii.find_spans("my card 378282246310005")] == ["short_card"]


def test_ibans_end_where_their_country_says():
    # Published example numbers, not real accounts.
    first, second = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text in (f"IBAN: {first} BIC: COBADEFF", f"{first} 2024", f"{first} {second} EUR", f"AB12 {first}"):
        found = [text[s:e] for kind, s, e, _ in pii.find_spans(text) if kind == "iban"]
        assert found == [x for x in (first, second) if x in text]
    assert not any(s[0] == "iban" for s in pii.find_spans(first.replace("89", "88") + " BIC"))


def test_licence_rules():
    name = lambda text: [x[0] for x in licences.find_licences(text)]
    assert name("Text.\nLicensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert name("Permission is hereby granted, free of charge, to any person obtaining a copy\nof "
                "this. The above copyright notice and this permission notice shall be included in "
                "all\ncopies.") == ["MIT"]
    assert name("GNU General Public License as published by X, either version 2 of the License, or "
                "(at your option) any later version.") == ["GPL-2.0-or-later"]
    assert name("She had a licence to drive.") == name("") == name(None) == []


def test_licences_in_wrapped_file_headers():
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a "
           "copy of the MPL was not distributed with this\nfile, You can obtain one at "
           "https://mozilla.org/MPL/2.0/.")
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of "
           "the GNU {}General Public License as published by\nthe Free Software Foundation, either "
           "version 3 of the License, or\n(at your option) any later version.\n\nThis program is "
           "distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are "
           "permitted provided that the following conditions are met:\n\n1. Redistributions of source "
           "code must retain the above copyright\nnotice, this list of conditions.\n2. Redistributions "
           "in binary form must reproduce the above\ncopyright notice, this list of conditions.")
    cases = {mpl: "MPL-2.0", gnu.format(""): "GPL-3.0-or-later", bsd: "BSD-2-Clause",
             gnu.format("Lesser "): "LGPL-3.0-or-later", gnu.format("Affero "): "AGPL-3.0-or-later",
             "Released under the\nMIT License": "MIT",
             "This work is licensed under a Creative Commons Attribution 4.0 International\nLicense.": "CC-BY-4.0",
             "Licensed under the Creative Commons\nAttribution-NonCommercial-ShareAlike 3.0": "CC-BY-NC-SA-3.0"}
    for text, licence in cases.items():
        for mark in ("", " * ", "# ", "// "):
            header = "\n".join(mark + line for line in text.split("\n"))
            assert [x[0] for x in licences.find_licences(header)] == [licence], header
    both = "SPDX-License-Identifier: MIT\nAll rights reserved"
    assert [(x[0], both[x[1]:x[2]]) for x in licences.find_licences(both)] == list(
        zip(("MIT", "All-Rights-Reserved"), both.split("\n")))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)  # invented words; "vrelk" and "zumgrod" stand for insults
    make = lambda bad: " ".join("vrelk" if bad and i % 9 == 0 else "zumgrod" if bad and i % 9 == 5 else
                                rng.choice("ka lo mi ten sur vo pel dra".split()) +
                                rng.choice("ra ne ti mo lu".split()) for i in range(80))
    rows = [(i, make(i % 4 == 0), int(i % 4 == 0)) for i in range(600)] + [(600, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    got = toxicity.score_toxicity(docs, model).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert np.mean([r.predicted == (r.toxic or 0) for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_training_reads_all_parts_of_long_texts(spark):
    long = "".join(chr(97 + i // 1000) for i in range(16_000))
    docs = spark.createDataFrame([(0, long), (1, "short"), (2, None), (3, "")], "doc_id int, text string")
    got = [r[0] for r in docs.orderBy("doc_id").select(toxicity.excerpts(F.col("text"), 800)).collect()]
    assert got[1:] == ["short", None, ""] and set(got[0]) == set(long) | {" "}
    assert len(got[0].replace(" ", "")) == 800 and got[0][0] == long[0] and got[0][-1] == long[-1]


def test_toxic_words_of_a_rare_language_are_learnt():
    # Invented words; "vrelk" and "quombat" stand for insults in a common and a rare language.
    rows = [("kara mone surti vrelk", 1)] * 800 + [("loosh tenump voilk quombat", 1)] * 8
    rows += [("kara mone surti lora", 0)] * 2400 + [("loosh tenump voilk kaosh", 0)] * 24
    find = toxicity.measure(toxicity.train_dictionaries(rows))
    saved = lambda text: find(text)[4]  # words on which the toxic dictionary saves two bytes
    assert saved("tenump quombat loosh") > 0 == saved("tenump kaosh loosh")


def test_empty_tables_give_empty_results(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = nothing.select("doc_id", F.lit(1).alias("toxic"))
    for result in (exact_dedup.find_duplicates(nothing), simhash.find_near_duplicates(nothing),
                   substring_dedup.remove_copied_spans(nothing), sharding.shard_documents(nothing, 4),
                   *mixing.mix_sources(nothing), mixing.mixed_texts(nothing),
                   bpe.encode_documents(nothing, path), pii.find_personal_data(nothing),
                   licences.scan_licences(nothing),
                   toxicity.score_toxicity(nothing, toxicity.train(nothing, labels))):
        assert result.count() == 0
