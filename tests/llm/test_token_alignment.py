"""Alignment of two tokenizers against a direct version on whole texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from logmend.llm import token_alignment as ta

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f)
         for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SYMBOLS = [*"  \n\t\r\x1c\x85\xa0abcTHE'sd.,!?09é́Σσ漢字😀▁<>|​　", "  ", " \n", "<|endoftext|>",
           "<s>", "<0x41>", "the ", " of", "'ll", "ing", "    ", "<unk>", "----", " été", " À", " ÷×", "ÿß"]


def direct(texts):
    """Groups and links of each text from whole encodings and sets of token ends."""
    bpe, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(FILES[1])
    bpe.encode_special_tokens = True
    for text in texts:
        groups = []
        encoded = bpe.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(pieces.id_to_piece, b))]
        if text and b"".join(spelled) == (" " + text).encode():
            single = {i: len(t) for t, i in bpe.get_vocab().items()}  # a letter for each byte
            a_ends = np.cumsum([single[i] for i in encoded.ids]).tolist()
            b_ends = np.cumsum([*map(len, spelled)]).tolist()
            a_from = b_from = 0
            for end in sorted({*a_ends} & {*b_ends}):
                a_to, b_to = a_ends.index(end) + 1, b_ends.index(end) + 1
                groups.append((encoded.ids[a_from:a_to], b[b_from:b_to]))
                a_from, b_from = a_to, b_to
        yield groups, Counter((x, y) for a, b in groups for x in a for y in b)


def random_texts(count):
    random.seed(4)
    return ["".join(random.choices(SYMBOLS, k=random.randint(1, 30))) for _ in range(count)]


def test_groups_and_links(spark, monkeypatch):
    long = " ".join(random_texts(400)).replace("▁", "_") + "x" * 3000 + " " * 700
    texts = [None, "", " ", "the", *random_texts(1500), long, long]
    docs = spark.createDataFrame([(None if i % 5 == 0 else i // 2, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, alignment int")
    rows = ta.align_tokens(docs, *FILES).select("text", "alignment.*").collect()
    assert [r.text for r in rows] == texts
    for row, (groups, links) in zip(rows, direct(texts)):
        assert [(g.a, g.b) for g in row.groups] == groups
        assert {(x.a, x.b): x.times for x in row.links} == links


def test_counts_over_all_documents(spark):
    texts = [None, "", "a▁b", *random_texts(60), *["the picking list"] * 3, "the listing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = list(direct(texts))
    documents = Counter(pair for _, links in aligned for pair in links)
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    spell = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    wanted = [(i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
               links.total(), sum(n for p, n in links.items() if documents[p] == most[p[0]]),
               sum(n * documents[p] for p, n in links.items()),
               sha256(spell(groups).encode()).hexdigest() if groups else "")
              for i, (groups, links) in enumerate(aligned)]
    assert sorted(map(tuple, ta.alignment_digests(docs, *FILES).collect())) == wanted
    assert ta.alignment_digests(docs.limit(0), *FILES).collect() == []


def test_rare_pairs_are_looked_up_by_a_shuffle(spark):
    rows = spark.createDataFrame(
        [(1, [(1, 1, 2), (1, 2, 1)]), (2, [(1, 1, 1)]), (3, [(1, 1, 5), (7, 7, 1)]), (4, [])],
        "row long, links array<struct<a int, b int, times int>>")
    pairs = ta.pair_frequencies(rows.selectExpr("inline(links)"))
    for most in (0, 1, 100):
        totals = {tuple(r) for r in ta.link_totals(rows, pairs, most).collect()}
        assert totals == {(1, 2, 7), (2, 1, 3), (3, 6, 16)}


def test_lockstep_merge_and_large_groups(monkeypatch):
    random_ = np.random.default_rng(1)
    a, b = (np.unique(random_.integers(1, 900, 400)) for _ in range(2))
    for lanes in ([0], range(0, 900, 50)):
        x, y = ta.common_ends(a, b, np.array(lanes))
        assert (a[x] == b[y]).all() and (a[x] == np.intersect1d(a, b)).all()
    ids = random_.integers(0, 9, 60)
    arguments = np.array([0, 0, 1]), ids, ids[::-1], np.array([0, 5, 50, 60]), np.array([0, 20, 58, 60]), 9
    whole = ta.group_links(*arguments)
    monkeypatch.setattr(ta, "LINKS_AT_ONCE", 30)
    assert all((p == q).all() for p, q in zip(whole, ta.group_links(*arguments)))
    assert whole[1].sum() == 5 * 20 + 45 * 38 + 10 * 2
