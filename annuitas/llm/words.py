"""Vectorised word scanning of Arrow text columns.

Texts are scanned as UTF-8 bytes, so a word is a run of bytes of a given class; every byte of a
non-ASCII character belongs to one class, which keeps characters whole. Each word gets a 64-bit hash
of its bytes, optionally with A-Z lower-cased first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes; a longer text is one slice of its own.
SLICE_BYTES = 500_000

_UPPER = slice(ord("A"), ord("Z") + 1)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


def _byte_class(spans: list[tuple[int, int]]) -> np.ndarray:
    inside = np.zeros(256, dtype=bool)
    for first, last in spans:
        inside[first:last + 1] = True
    return inside


#: Letters and digits: ASCII digits, ASCII letters and every non-ASCII character.
ALPHANUMERIC = _byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Everything but the space and the control characters from tab to carriage return.
NON_SPACE = ~_byte_class([(0x20, 0x20), (0x09, 0x0D)])

_CODES = np.random.default_rng(20).integers(1, 2**63, size=256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[_UPPER] = _CODES[ord("a"):ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, SLICE_BYTES + SLICE_BYTES // 8)
            for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
                steps = np.full(n, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    text: np.ndarray     #: row of the text in the slice
    start: np.ndarray    #: first byte in the slice's data
    end: np.ndarray      #: byte after the last
    hash: np.ndarray     #: 64-bit hash of the word
    first: np.ndarray    #: per text, its first word; one entry more than texts
    data: np.ndarray     #: the slice's bytes
    offsets: np.ndarray  #: per text, its first byte in data; one entry more than texts

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``size`` consecutive words within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        value = self.hash[:n].copy()
        for k in range(1, size):
            value = mix(value) + self.hash[k:n + k]
        at = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        return at, mix(value[at])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column without copying; a null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts, or lists, together hold about ``SLICE_BYTES`` bytes, or values.

    After the last one, memory that Arrow keeps of earlier batches goes back to the system, as workers live on after a step.
    """
    if not batch.num_rows:
        return
    values = batch.column(column)
    if pa.types.is_list(values.type):
        offsets = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(values), 0).to_numpy(), dtype=np.int64)))
    else:
        _, offsets = text_buffers(values)
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end
    pa.default_memory_pool().release_unused()


def scan(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of every text; words never run from one text into the next."""
    data, offsets = text_buffers(texts)
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    up, down = _powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(text, start, end, hashes, first, data, offsets)


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``scan`` gives them."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    return scan(pa.array(words), np.ones(256, dtype=bool)).hash
