"""The words of whole texts as arrays of 64-bit hashes, computed on the bytes
of an Arrow column without a Python object per text or word.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Arrays of eight bytes for each byte of a slice are held at a time.
SLICE_BYTES = 1 << 18
BREAKS = np.zeros(256, bool)
BREAKS[[0x20, 9, 10, 11, 12, 13]] = True
BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[BREAKS] = 0
FOLDED = BYTES.copy()
FOLDED[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
#: Marks between words, where punctuation does not belong to them.
MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """``hashes`` and first byte of every word; text i has the words from
    ``bounds[i]`` up to ``bounds[i + 1]``. ``data`` and ``offsets`` are the
    texts' bytes and where each begins."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice's texts have about ``SLICE_BYTES``; a longer text
    is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    begin = size = 0
    for at, here in enumerate(sizes.tolist()):
        if size and size + here > SLICE_BYTES:
            yield batch.slice(begin, at - begin)
            begin, size = at, 0
        size += here
    if begin < batch.num_rows:
        yield batch.slice(begin)


def words_of(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = BREAKS) -> Words:
    """Hash the words of each text; null texts have none. With ``fold_case``,
    A to Z count as a to z. ``breaks`` tells which bytes lie between words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64),
                     np.zeros(len(offsets), np.int64), data, offsets)
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text's first word never continues the text before
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, np.zeros(len(offsets), np.int64), data, offsets)
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), BASE), dtype=np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = np.where(breaks, np.uint64(0), FOLDED if fold_case else BYTES)
    values = codes[data[starts[0]:]] * powers[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return Words(hashes, starts, np.searchsorted(starts, offsets), data, offsets)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the bounds of each text's. A text
    with fewer words has one, of all its words; one without words has none."""
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = words.bounds[1:][owner] - np.arange(n)  # words up to the text's end
    total = np.zeros(n, np.uint64)
    for step in range(size):
        part = words.hashes[step:] * np.uint64(2 * (step + 1) * 0x2545F491 + 1)
        total[:n - step] += np.where(left[:n - step] > step, mix(part), np.uint64(0))
    first = np.arange(n) == words.bounds[:-1][owner]
    whole = (left >= size) | first
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner[whole], minlength=len(counts)))])
    return mix(total[whole]), ends.astype(np.int64)
