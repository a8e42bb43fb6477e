"""A corpus as token files: ids in document order, in shards that answer lookups.

Documents are dealt to tasks by ranges of their ids.  Every task encodes its texts and writes
wavelet matrices (``logmend.llm.wavelet``) of a bounded number of tokens.  A file appears
under its name only when it is complete, so a task that runs again replaces what an earlier
try left.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmend.llm.token_cache import SPELLED_LETTERS, TokenCache, text_runs
from logmend.llm.wavelet import TokenFile, write_tokens
from logmend.session import fresh_dir, local_path, materialize

END_ID = 2
TASK_BYTES = 32 << 20
FILE_TOKENS = 1 << 24
FILES = "part int, piece int, path string, documents long, tokens long"
SPANS = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Python takes these for white space, tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
MARKED_WORD = re.compile(r'([a-zß-öø-ÿ]+)([.,;:!?)"]*)')


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local folder or of a URI such as ``s3://`` or ``hdfs://``."""
    return fs.FileSystem.from_uri(local_path(path))


def _is_western(text: str) -> bool:
    """Whether a text only has characters whose lower case does not depend on others."""
    try:
        text.encode("cp1252")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def _words_and_cache(source: str) -> tuple[Callable[[str], Iterable[str]], TokenCache]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    added = re.compile("|".join(re.escape(t.content.lower())
                                for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
    merge = tokenizer.model.tokenize

    def split(text: str) -> Iterable[str]:
        if _is_western(text) and not added.search(lower := text.lower()):
            text = lower  # as the tokenizer does, letter by letter
        return [text] if SEPARATORS.search(text) else text.split()

    def encode(word: str) -> list[int]:
        if plain := MARKED_WORD.fullmatch(word):  # nothing to normalise or split further
            return [token.id for part in plain.groups() if part
                    for token in merge(part.translate(SPELLED_LETTERS))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return split, TokenCache(encode)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      task_bytes: int = TASK_BYTES, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the tokens of all texts below ``folder``, each text followed by ``end_id``.

    ``tokenizer`` is the path, on the driver, of a ``tokenizer.json`` file that lower-cases
    text and drops white space.  Its added tokens are recognised in texts.  A file takes
    documents until it has ``file_tokens`` tokens; a text is never cut.

    Returns one row per file: ``path``, ``documents``, ``tokens`` and ``before``, the tokens of
    all earlier files.  Documents ascend by ``doc_id``, NULL first, repeated ids in the order
    of the input.  A NULL or empty text gives the end id alone; an empty table gives no files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.monotonically_increasing_id().alias("row"))
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    # The row's number lets many documents without an id go to several tasks.
    rows = rows.repartitionByRange(-(-total // task_bytes) or 1, "doc_id", "row")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (split, cache), part, piece = _words_and_cache(source), TaskContext.get().partitionId(), 0
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        names, ids, sizes = [], [], []

        def finish() -> pa.RecordBatch:
            documents = pa.table({"doc_id": pa.concat_arrays(names),
                                  "end": np.cumsum(np.concatenate(sizes))})
            path = f"{root}/part-{part:06d}-{piece:04d}.tokens"
            draft = f"{path}.{uuid.uuid4().hex}"
            tokens = np.concatenate(ids)
            with system.open_output_stream(draft) as file:
                write_tokens(file, tokens, documents)
            system.move(draft, path)
            name = f"{folder}/{os.path.basename(path)}"
            return pa.RecordBatch.from_pylist([{
                "part": part, "piece": piece, "path": name, "documents": len(documents),
                "tokens": len(tokens)}], pa.schema([
                    ("part", pa.int32()), ("piece", pa.int32()), ("path", pa.string()),
                    ("documents", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            start = 0
            for run in text_runs(batch.column(1)):
                found, counts = cache.encode_all(map(split, run))
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                names.append(batch.column(0).slice(start, len(run)))
                start += len(run)
                if sum(map(len, ids)) >= file_tokens:
                    yield finish()
                    names, ids, sizes, piece = [], [], [], piece + 1
        if names:
            yield finish()

    files = materialize(rows.sortWithinPartitions("doc_id", "row").select("doc_id", "text")
                        .mapInArrow(write, FILES), "token-files")
    # One row per file, so a single task can add them up.
    earlier = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens",
                        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in token files, read back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``files`` has ``path`` and ``before``, as ``write_token_files`` returns them.  ``start`` is
    the place of a document's first token in the whole corpus; the checksum covers its ids as
    little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = open_folder(path)
                with system.open_input_file(name) as file:
                    tokens = TokenFile(file)
                    raw = memoryview(tokens.read().astype("<u4")).cast("B")
                ends = tokens.documents["end"].to_numpy()
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [tokens.documents["doc_id"].combine_chunks(), pa.array(before + starts),
                     pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    count = max(1, files.count())
    return files.select("path", "before").repartition(count).mapInArrow(read, SPANS)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write ``documents`` as token files and return each document's place and checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, fresh_dir(spark, "tokens"), tokenizer))
