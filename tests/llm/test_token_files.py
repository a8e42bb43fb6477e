"""Token files: exact round trips and lookups against plain arrays."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logmend.llm import wavelet
from logmend.llm.token_files import read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["The picking list, THE LIST.", None, "", "  \n", "it's <|endoftext|> o'Sullivan's #2",
         "<|ENDOFTEXT|> x", "ΑΣ İstanbul é É ﬁ", "a\x1cb !\x1c? \x85c\xa0d　e", "12,000.50 a1b2 ***",
         "Été ÀÉ, Straße: ÿ œŒ “Quoted” – ŠŽ ÷ × ª º µ ñÑ\xadx e\u0301", "".join(map(chr, range(32, 0x250))),
         " ".join(map(chr, range(0xa0, 0x180))), "word " * 5000, "x" * 4000, "don't. (yes) \"no\" end"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def expected(tokenizer, rows):
    start, found = 0, []
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return found


@pytest.mark.parametrize("task_bytes, file_tokens", [(1 << 20, 1 << 20), (3000, 50)])
def test_documents_come_back(spark, tokenizer, tmp_path, task_bytes, file_tokens):
    rows = [(7 * i % len(TEXTS), text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(4)
    files = write_token_files(docs, str(tmp_path / "out"), TOKENIZER, 2, task_bytes, file_tokens)
    read = sorted(map(tuple, read_token_files(files).collect()), key=lambda r: r[1])
    assert read == expected(tokenizer, sorted(r[:2] for r in rows))
    assert len(os.listdir(tmp_path / "out")) == files.count()
    assert (files.count() > 4) == (file_tokens == 50)


def test_repeated_and_missing_ids(spark, tokenizer, tmp_path):
    rows = [(None, "first"), (3, "same"), (None, "second one"), (3, "same"), (1, "low")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    files = write_token_files(docs, str(tmp_path / "ids"), TOKENIZER)
    read = sorted(map(tuple, read_token_files(files).collect()), key=lambda r: r[1])
    assert read == expected(tokenizer, [rows[0], rows[2], rows[4], rows[1], rows[3]])
    empty = write_token_files(docs.limit(0), str(tmp_path / "none"), TOKENIZER)
    assert read_token_files(empty).collect() == []


@pytest.mark.parametrize("count, highest", [(0, 1), (1, 1), (5000, 1), (5000, 70_000), (4096, 300)])
def test_lookups(monkeypatch, count, highest):
    monkeypatch.setattr(wavelet, "BLOCK_BITS", 512)
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), highest)
    file = io.BytesIO()
    wavelet.write_tokens(file, ids, pa.table({"end": [count]}))
    tokens = wavelet.TokenFile(file)
    assert len(tokens) == count and (tokens.read() == ids).all()
    assert all(tokens.token(i) == ids[i] for i in range(0, count, 37))
    for token in {0, 1, 2, 17, highest, highest + 1, 1 << 20}:
        places = np.flatnonzero(ids == token)
        assert tokens.count(token) == len(places)
        assert tokens.count(token, 100, 700) == np.count_nonzero(ids[100:700] == token)
        for n in {0, 1, len(places) // 2, len(places) - 1, len(places)}:
            assert tokens.find(token, n) == (places[n] if 0 <= n < len(places) else None)
    with pytest.raises(IndexError):
        tokens.token(count)


def test_cut_file_is_refused():
    file = io.BytesIO()
    wavelet.write_tokens(file, np.arange(99), pa.table({"end": [99]}))
    for size in (0, 9, len(file.getvalue()) - 1):
        with pytest.raises(ValueError):
            wavelet.TokenFile(io.BytesIO(file.getvalue()[:size]))
