"""Token ids in one compressed file, as a wavelet matrix with rank and select support.

The matrix holds one plane of bits for each bit of an id, highest first.  Below each plane
the tokens are reordered, those with a 0 first.  Counting the ones before a place therefore
follows a token down the planes, and finding the n-th one or zero leads back up.  So a file
answers which token stands at a place, how often a token occurs in a range and where its
n-th occurrence is, and reads only the blocks of the planes that it needs.

Layout: ``MAGIC``, the compressed blocks of all planes, a table of the blocks, a table of the
documents, the three numbers of ``TRAILER`` (where the tables start and how many tokens there
are), ``MAGIC``.
"""

from __future__ import annotations

import struct
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"TOKWAVE1"
TRAILER = struct.Struct("<QQQ")
BLOCK_BITS = 1 << 18
KEPT_BLOCKS = 256


def _packed_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_tokens(file: BinaryIO, ids: np.ndarray, documents: pa.Table) -> None:
    """Write token ids, which must not be negative, and a table of the documents they form.

    The table needs a column ``end``: the place behind each document's last token.
    """
    width = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
    press = zstandard.ZstdCompressor(level=3)
    file.write(MAGIC)
    at, blocks = len(MAGIC), []
    for plane in range(width):
        bits = (ids >> (width - 1 - plane) & 1).astype(bool)
        ones = 0
        for start in range(0, len(bits), BLOCK_BITS):
            part = bits[start:start + BLOCK_BITS]
            packed = press.compress(np.packbits(part, bitorder="little").tobytes())
            file.write(packed)
            blocks.append((plane, at, len(packed), ones))
            at += len(packed)
            ones += int(np.count_nonzero(part))
        ids = np.concatenate([ids[~bits], ids[bits]])
        blocks.append((plane, at, 0, ones))  # closes the plane with its number of ones
    names = ("plane", "offset", "size", "ones_before")
    table = _packed_table(pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*blocks))}))
    file.write(table)
    file.write(_packed_table(documents))
    file.write(TRAILER.pack(at, at + len(table), len(ids)) + MAGIC)


class TokenFile:
    """Reads a file that ``write_tokens`` wrote; ``file`` has to allow seeking."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        end = file.seek(0, 2) - len(MAGIC) - TRAILER.size
        tail = self._bytes(end, TRAILER.size + len(MAGIC)) if end >= len(MAGIC) else b""
        if tail[TRAILER.size:] != MAGIC:
            raise ValueError("not a token file, or cut short")
        blocks_at, documents_at, self.size = TRAILER.unpack(tail[:TRAILER.size])
        blocks = pa.ipc.open_stream(self._bytes(blocks_at, documents_at - blocks_at)).read_all()
        self.documents = pa.ipc.open_stream(self._bytes(documents_at, end - documents_at)).read_all()
        self._per_plane = -(-self.size // BLOCK_BITS) + 1
        self._offsets, self._sizes, self._ones = (
            blocks[c].to_numpy().reshape(-1, self._per_plane) for c in ("offset", "size", "ones_before"))
        self.width = len(self._ones)
        self._zeros = self.size - self._ones[:, -1]
        self._block = lru_cache(KEPT_BLOCKS)(self._read_block)

    def __len__(self) -> int:
        return self.size

    def _bytes(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)

    def _read_block(self, plane: int, block: int) -> np.ndarray:
        packed = self._bytes(int(self._offsets[plane, block]), int(self._sizes[plane, block]))
        raw = zstandard.ZstdDecompressor().decompress(packed)
        count = min(BLOCK_BITS, self.size - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=count, bitorder="little").view(bool)

    def _rank(self, plane: int, place: int) -> int:
        """Ones before a place of a plane."""
        block, inside = divmod(place, BLOCK_BITS)
        before = int(self._ones[plane, block])
        return before + int(np.count_nonzero(self._block(plane, block)[:inside])) if inside else before

    def _select(self, plane: int, bit: int, n: int) -> int:
        """Place of the n-th one or zero of a plane, from 0."""
        before = self._ones[plane]
        if not bit:
            before = np.minimum(np.arange(self._per_plane) * BLOCK_BITS, self.size) - before
        block = int(np.searchsorted(before, n, side="right")) - 1
        places = np.flatnonzero(self._block(plane, block) == bool(bit))
        return block * BLOCK_BITS + int(places[n - before[block]])

    def token(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        found = 0
        for plane in range(self.width):
            bit = bool(self._block(plane, place // BLOCK_BITS)[place % BLOCK_BITS])
            ones = self._rank(plane, place)
            place = int(self._zeros[plane]) + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in a range stand below the last plane."""
        if token < 0 or token >> self.width:
            return 0, 0
        for plane in range(self.width):
            first, last = self._rank(plane, start), self._rank(plane, stop)
            if token >> (self.width - 1 - plane) & 1:
                start, stop = int(self._zeros[plane]) + first, int(self._zeros[plane]) + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of an id from ``start`` up to before ``stop``."""
        stop = self.size if stop is None else min(stop, self.size)
        begin, end = self._range(token, min(start, stop), stop)
        return end - begin

    def find(self, token: int, n: int = 0) -> int | None:
        """Place of the n-th occurrence of an id, from 0; None if there are fewer."""
        begin, end = self._range(token, 0, self.size)
        place = begin + n
        if not begin <= place < end:
            return None
        for plane in reversed(range(self.width)):
            if token >> (self.width - 1 - plane) & 1:
                place = self._select(plane, 1, place - int(self._zeros[plane]))
            else:
                place = self._select(plane, 0, place)
        return place

    def read(self) -> np.ndarray:
        """All ids, as unsigned 32-bit numbers, put together from the last plane upwards."""
        ids = np.zeros(self.size, np.uint32)
        for plane in reversed(range(self.width)):
            blocks = [self._read_block(plane, b) for b in range(self._per_plane - 1)]
            bits = np.concatenate([np.empty(0, bool), *blocks])
            above = np.empty_like(ids)
            above[~bits] = ids[:self._zeros[plane]]
            above[bits] = ids[self._zeros[plane]:] | np.uint32(1 << (self.width - 1 - plane))
            ids = above
        return ids
