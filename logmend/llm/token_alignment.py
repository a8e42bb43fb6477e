"""Alignment of the tokens that two tokenizers make of the same text.

Places where tokens of both end cut a text into groups, the smallest spans that both
tokenizers agree on.  They are found by merging the two lists of token ends in lockstep:
one vector of pointers holds the place in either list for all documents of a batch, every
step moves all of them on and emits the cuts met, and documents that are done drop out.
Long documents take part in several places at once, so no step runs for one document alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from logmend.llm.token_cache import (BYTE_LETTERS, SPACED_WORD, SPELLED_LETTERS, TokenCache,
                                     text_runs)
from logmend.session import materialize

LANE_BYTES = 512
LINKS_AT_ONCE = 1 << 20
BROADCAST_PAIRS = 1 << 20
SPACE = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")

IDS = ArrayType(IntegerType())
ALIGNMENT = StructType([
    StructField("groups", ArrayType(StructType([StructField("a", IDS), StructField("b", IDS)]))),
    StructField("links", ArrayType(StructType([
        StructField(name, IntegerType()) for name in ("a", "b", "times")]))),
])

SUMMARY = StructType([StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
                     + [StructField("groups_sha256", StringType()), ALIGNMENT["links"]])


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentence-piece one (B), with their tokens' bytes.

    A reads the text behind one space, which B adds by itself.  Special tokens are never
    recognised in a text.
    """

    def __init__(self, bpe: str, pieces: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        a = Tokenizer.from_str(bpe)
        a.encode_special_tokens = True
        b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        space = [b.piece_to_id(SPACE)]
        merge = a.model.tokenize

        def a_ids(word: str) -> list[int]:
            if PLAIN_WORD.fullmatch(word):  # a single unit to merge, its space spelled out
                return [token.id for token in merge(
                    BYTE_LETTERS[32] + word[1:].translate(SPELLED_LETTERS))]
            return a.encode(word, add_special_tokens=False).ids

        self.a = TokenCache(a_ids)
        self.b = TokenCache(lambda word: b.encode(word[1:]) or space)
        letters = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
        spelled = {i: bytes(map(letters.get, token)) for token, i in a.get_vocab(False).items()}
        self.a_bytes = np.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], object)
        self.b_bytes = np.array([self._piece_bytes(b.id_to_piece(i)) for i in range(len(b))], object)
        self.a_sizes, self.b_sizes = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of A and their number per text, then the same of B.

        A text has no tokens if it is empty or either tokenizer's bytes differ from it.
        """
        spaced = [" " + text for text in texts]
        words = [SPACED_WORD.findall(text) for text in spaced]
        right = np.array([*map(bool, texts)], bool)
        found = []
        for cache, spelled in ((self.a, self.a_bytes), (self.b, self.b_bytes)):
            ids, sizes = cache.encode_all(words)
            found.append((ids, sizes))
            tokens, start = spelled[ids], 0
            for i, (text, size) in enumerate(zip(spaced, sizes.tolist())):
                right[i] &= b"".join(tokens[start:start + size]) == text.encode()
                start += size
        return [part for ids, sizes in found
                for part in (ids[np.repeat(right, sizes)], np.where(right, sizes, 0))]


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists where both hold the same number, by a merge in lockstep.

    ``lanes`` are the numbers, rising, after which a lane of the merge begins.
    """
    a, b = (np.searchsorted(ends, lanes, side="right") for ends in (a_ends, b_ends))
    a_stop, b_stop = np.append(a[1:], len(a_ends)), np.append(b[1:], len(b_ends))
    found = [(a[:0], b[:0])]
    while True:
        going = (a < a_stop) & (b < b_stop)
        if not going.all():
            a, b, a_stop, b_stop = a[going], b[going], a_stop[going], b_stop[going]
        if not len(a):
            break
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        found.append((a[cut], b[cut]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
    a, b = (np.concatenate(places) for places in zip(*found))
    return np.sort(a), np.sort(b)


def _linked_pairs(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their times added up."""
    keys, places = np.unique(keys, return_inverse=True)
    return keys, np.bincount(places, times, len(keys)).astype(np.int64)


def group_links(owner: np.ndarray, a: np.ndarray, b: np.ndarray, a_starts: np.ndarray,
                b_starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between all tokens A and B of each group, as ``(owner * width + a) * width + b``.

    ``owner`` is the document of each group and ``width`` exceeds all ids.  Returns distinct
    links, rising, with the number of times each occurs.
    """
    a_sizes, b_sizes = np.diff(a_starts), np.diff(b_starts)
    links = a_sizes * b_sizes
    found = []
    for group in np.flatnonzero(links > LINKS_AT_ONCE):  # distinct ids first, they are few
        (x, n), (y, m) = (np.unique(ids[starts[group]:starts[group + 1]], return_counts=True)
                          for ids, starts in ((a, a_starts), (b, b_starts)))
        keys = (owner[group] * width + x.astype(np.int64))[:, None] * width + y
        found.append((keys.reshape(-1), np.outer(n, m).reshape(-1)))
    groups = np.flatnonzero(links <= LINKS_AT_ONCE)
    runs = np.cumsum(links[groups]) // LINKS_AT_ONCE
    for run in np.split(groups, np.flatnonzero(np.diff(runs)) + 1):
        count = links[run]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        across = np.repeat(b_sizes[run], count)
        x = a[np.repeat(a_starts[run], count) + place // across]
        y = b[np.repeat(b_starts[run], count) + place % across]
        keys = (np.repeat(owner[run], count) * width + x) * width + y
        found.append(_linked_pairs(keys, np.ones(len(keys))))
    return _linked_pairs(*(np.concatenate(c) for c in zip(*found)))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def align_batch(pair: TokenizerPair, texts: list[str]) -> pa.StructArray:
    """Groups and links of each text."""
    a, a_counts, b, b_counts = pair.encode(texts)
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    text_ends = np.append(0, a_ends)[np.cumsum(a_counts)]
    text_starts = np.append(0, text_ends[:-1])
    inner = np.arange(0, text_ends[-1], LANE_BYTES)
    a_cuts, b_cuts = common_ends(a_ends, b_ends, np.union1d(text_starts, inner))
    a_starts, b_starts = np.append(0, a_cuts + 1), np.append(0, b_cuts + 1)
    owner = np.searchsorted(text_ends, a_ends[a_cuts], side="left")
    width = max(len(pair.a_sizes), len(pair.b_sizes))
    keys, times = group_links(owner, a, b, a_starts, b_starts, width)

    def lists(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values)

    def structs(**columns: pa.Array | np.ndarray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c.astype(np.int32))
             for c in columns.values()], names=list(columns))

    groups = structs(a=lists(a_starts, pa.array(a)), b=lists(b_starts, pa.array(b)))
    links = structs(a=keys // width % width, b=keys % width, times=times)
    count = len(texts)
    return structs(
        groups=lists(_offsets(np.bincount(owner, minlength=count)), groups),
        links=lists(_offsets(np.bincount(keys // width // width, minlength=count)), links))


@lru_cache(maxsize=1)
def _pair(bpe: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(bpe, pieces)


def _aligner(bpe_file: str, piece_file: str) -> Callable[[pa.Array], Iterator[pa.StructArray]]:
    """Function that aligns a batch of texts in runs of bounded size."""
    with open(bpe_file, encoding="utf-8") as file:
        bpe = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()
    return lambda texts: (align_batch(_pair(bpe, pieces), run) for run in text_runs(texts))


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """``docs`` with ``alignment``, a struct of the ``groups`` and ``links`` of each ``text``.

    The files are a byte-level BPE tokenizer (A) and a sentence-piece model (B) on the
    driver.  A group has the ids ``a`` and ``b`` of its tokens in order.  A link is a pair of
    ids that share a group, with the ``times`` it occurs: once for each token A and token B.

    Texts that are NULL, empty or changed by a tokenizer have empty lists.  Very long texts are
    aligned whole.  Repeated rows, NULL ids and other columns pass through; a column with the
    added name is replaced.
    """
    aligned = _aligner(bpe_file, piece_file)

    @F.arrow_udf(ALIGNMENT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            yield pa.concat_arrays(aligned(texts))

    return docs.withColumn("alignment", align(F.col("text").cast("string")))


def summarise(alignment: pa.StructArray) -> pa.StructArray:
    """Sizes of alignments, a digest of their groups, and their links."""
    groups, links = alignment.field("groups"), alignment.field("links")
    tokens = [groups.values.field(side) for side in ("a", "b")]
    bounds = groups.offsets.to_numpy()
    counts = [np.diff(t.offsets.to_numpy()[bounds]) for t in tokens]
    spelled = pc.binary_join_element_wise(
        *(pc.binary_join(t.cast(pa.large_list(pa.string())), ",") for t in tokens), "|")
    texts = pc.binary_join(pa.ListArray.from_arrays(groups.offsets, spelled), ";").to_pylist()
    times = np.append(0, np.cumsum(links.values.field("times").to_numpy(), dtype=np.int64))
    columns = [*counts, np.diff(bounds), np.diff(times[links.offsets.to_numpy()])]
    digests = [sha256(t.encode()).hexdigest() if t else "" for t in texts]
    return pa.StructArray.from_arrays(
        [*(pa.array(c.astype(np.int64)) for c in columns), pa.array(digests, pa.string()), links],
        names=SUMMARY.names)


def pair_frequencies(links: DataFrame) -> DataFrame:
    """``pair``, the ``documents`` that link it, and whether that is ``best`` for its id A.

    ``links`` has one row per document and linked pair, with ``a`` and ``b``.
    """
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(best, "a").select(
        _pair_key("a", "b"), "documents", (F.col("documents") == F.col("most")).alias("best"))


def _pair_key(a: str, b: str):
    return F.shiftleft(F.col(a).cast("long"), 32).bitwiseOR(F.col(b).cast("long")).alias("pair")


def _frequent(pairs: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` pairs are in as many documents."""
    by_power = (pairs.groupBy(F.floor(F.log2("documents")).cast("int").alias("power")).count()
                .orderBy(F.desc("power")).collect())  # one row per power of two
    total, least = 0, by_power[0]["power"] + 1 if by_power else 0
    for power, count in by_power:
        total += count
        if total > most:
            break
        least = power
    return 2 ** least


def link_totals(rows: DataFrame, pairs: DataFrame, most_broadcast: int = BROADCAST_PAIRS
                ) -> DataFrame:
    """``row`` with ``n_best`` and ``count_sum`` over its ``links``, from the pairs' frequencies.

    Frequent pairs, at most ``most_broadcast``, are looked up where the rows are; they make
    up most links.  Only links of rare pairs are shuffled.
    """
    least = _frequent(pairs, most_broadcast)
    links = rows.select("row", F.explode("links").alias("link")).select(
        "row", _pair_key("link.a", "link.b"), "link.times")
    common = F.broadcast(pairs.where(F.col("documents") >= least))
    rare = pairs.where(F.col("documents") < least)
    totals = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
              F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    near = links.join(common, "pair", "left")
    found = near.where("documents is not null").groupBy("row").agg(*totals)
    far = links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair")
    return found.unionByName(far.groupBy("row").agg(*totals)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_digests(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """Sizes of each document's alignment, how usual its links are, and a digest of its groups.

    ``n_best`` counts links to the id B that the id A is linked to in most documents, ties
    included; ``count_sum`` adds up the documents of all links' pairs.  Documents without
    tokens have zeros and an empty digest.
    """
    aligned = _aligner(bpe_file, piece_file)

    @F.arrow_udf(SUMMARY)
    def summary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            yield pa.concat_arrays(map(summarise, aligned(texts)))

    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                   summary(F.col("text").cast("string")).alias("summary"))
                       .select("row", "doc_id", "summary.*"), "alignments")
    pairs = materialize(pair_frequencies(rows.select(F.inline("links"))), "linked-pairs")
    return rows.drop("links").join(link_totals(rows, pairs), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Alignment of every text of ``documents``; the tokenizers are in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_digests(spark.read.parquet(f"{tables}/documents.parquet"),
                             os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
