"""Vectorised word splitting and fingerprints over Arrow text columns.

A column of texts is handled as one byte buffer: a lookup table says which
bytes belong to words, and words are compared by 64-bit fingerprints. UTF-8
keeps every byte of a non-ASCII character at 0x80 or above, so rules stated on
ASCII characters can be applied byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~(((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 32))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALNUM = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90))
         | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LONG_WORD = 64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array (null: empty), and where each value starts; one more start ends the last."""
    wide = texts.cast(pa.large_binary()).fill_null(b"")
    if len(wide) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = wide.buffers()
    bounds = np.frombuffer(starts, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # the byte after each word
    bounds: np.ndarray  # index of each text's first word; one more ends the last text
    prints: np.ndarray  # 64-bit fingerprint of each word


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    data, texts_at = text_buffer(texts)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = texts_at[(texts_at > 0) & (texts_at < len(data))]  # a word never runs over two texts
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, texts_at), _fingerprints(data, start, end))


def _fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the 8 bytes from each place on
    length = end - start
    prints = length.astype(np.uint64)
    todo = np.flatnonzero(length <= _LONG_WORD)
    at = 0
    while len(todo):
        left = np.minimum(length[todo] - at, 8)
        chunk = eights[start[todo] + at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left.astype(np.uint64)))
        prints[todo] = mix(prints[todo] * _M2 + mix(chunk + np.uint64(at + 1)))
        at += 8
        todo = todo[length[todo] > at]
    for i in np.flatnonzero(length > _LONG_WORD):
        prints[i] = int.from_bytes(blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    return prints


def ngram_prints(prints: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint of each run of ``n`` consecutive values, also over the edges of texts."""
    size = max(len(prints) - n + 1, 0)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + prints[k:k + size]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Pieces of ``batch`` with about ``most`` bytes of ``column`` each; a longer text has a piece of its own."""
    _, at = text_buffer(batch.column(column))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def covered(starts: np.ndarray, length: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` places from one of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, size), -1)
    return np.cumsum(steps[:-1]) > 0
