"""Words of whole texts as NumPy arrays, and Rabin-Karp hashes of word windows.

Texts stay in Arrow's UTF-8 buffer.  Words are found by classifying its bytes,
so a batch of documents costs a few array passes instead of a Python loop over
words.  A window hash is the polynomial of its word hashes modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; bounds the memory of a Python worker.
CHUNK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)

_BYTES = np.arange(256)
#: ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return).
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes of letters and digits; all bytes of non-ASCII characters count as letters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data`` and the first word of each text."""

    data: np.ndarray    # uint8, the texts' UTF-8 bytes, one after the other
    start: np.ndarray   # int64 per word
    end: np.ndarray     # int64 per word
    first: np.ndarray   # int64 per text, plus the total number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary array; a null has no bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, letters: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes for which ``letters`` is true, never across two texts.

    ``fold`` maps every byte first, for example :data:`LOWER`.
    """
    data, bounds = utf8_parts(texts)
    if fold is not None:
        data = fold[data]
    inside = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different (the SplitMix64 finaliser)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word, from eight of its bytes at a time."""
    size = words.end - words.start
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    hashes = size.astype(np.uint64) * _BASE
    rows, at, left = slice(None), words.start, size
    while len(left):
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        hashes[rows] = mixed(hashes[rows] ^ (eights[at] << unused))
        longer = np.flatnonzero(left > 8)
        rows = longer if isinstance(rows, slice) else rows[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return hashes


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words that lie in one text, and their first words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for j in range(width):
        rolled = rolled * _BASE + hashes[j : j + count]
    fits = np.ones(len(hashes), bool)
    for j in range(1, width):  # the last words of a text begin no window
        last = first[1:] - j
        fits[last[last >= first[:-1]]] = False
    at = np.flatnonzero(fits[:count])
    return rolled[at], at


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text",
           most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``most`` bytes in column ``text``; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8_parts(batch.column(text))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def planes(numbers: np.ndarray) -> bytes:
    """Little-endian integers as byte planes: the constant high bytes then compress to nothing."""
    width = numbers.dtype.itemsize
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, width).T).tobytes()


def from_planes(packed: bytes, kind: str) -> np.ndarray:
    """The numbers that :func:`planes` packed."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(kind).ravel()


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    texts = len(words.first) - 1
    kept = np.flatnonzero(keep)
    text = words.text_of()[kept]
    more = np.ones(len(kept), bool)  # another kept word of the same text follows
    more[:-1] = text[1:] == text[:-1]
    more[-1:] = False
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.start[kept]] += 1
    change[words.end[kept] + more] -= 1
    data = words.data.copy()
    data[words.end[kept[more]]] = 0x20
    size = np.bincount(text, words.end[kept] - words.start[kept] + more, texts).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    out = data[np.cumsum(change[:-2], dtype=np.int8).astype(bool)]
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(bounds), pa.py_buffer(out))


def intervals(words: Words, marked: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """For each text, where its maximal runs of marked words begin and end (word positions, ends exclusive)."""
    text = words.text_of()
    edge = np.concatenate([[True], text[1:] != text[:-1], [True]])
    before = np.concatenate([[False], marked])[: len(marked)]
    after = np.concatenate([marked, [False]])[1:]
    begin = np.flatnonzero(marked & (edge[: len(marked)] | ~before))
    end = np.flatnonzero(marked & (edge[1 : len(marked) + 1] | ~after))
    bounds = np.searchsorted(begin, words.first).astype(np.int32)
    return tuple(pa.ListArray.from_arrays(bounds, (x - words.first[text[x]] + more).astype(np.int32))
                 for x, more in ((begin, 0), (end, 1)))
