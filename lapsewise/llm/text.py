"""Words and word shingles of many texts at once, as 64-bit hashes in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
GROUP = 500_000  # bytes of text that are hashed together; a longer text is hashed alone

_random = np.random.default_rng(7)
# Each byte's value in the polynomial; A-Z count as a-z.
BYTES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 2**64)
SEQUENCE = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)  # by place in a shingle
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * GROUP), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_edges(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of texts that lie in ``data`` between ``offsets``, and each text's first word.

    A word is a run of bytes for which ``is_word`` holds: by default, what stands between ASCII white space.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from ``starts`` to each of ``ends``, with A-Z equal to a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, len(data)), out=sums[1:])
    scale = powers(INVERSE, len(data) + 1)[starts]
    return [mix((sums[end] - sums[starts]) * scale) for end in ends]


def grouped(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some texts of an Arrow array at a time, and their offsets; null texts are empty."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + GROUP, "right")) - 1)
        yield data[offsets[start]:offsets[end]], (offsets[start:end + 1] - offsets[start]).astype(np.int64)
        start = end


def shingle_hashes(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes and hashes of all runs of so many words of some texts at a time, and each text's first word.

    Runs go on into the next text: a text's own runs are those that start ``words - 1`` words before its end or earlier.
    """
    for data, offsets in grouped(texts):
        starts, ends, first = word_edges(data, offsets)
        hashes, = span_hashes(data, starts, ends)
        shingles = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for place in range(words):
            shingles += hashes[place:place + len(shingles)] * SEQUENCE[place]
        yield hashes, mix(shingles), first


def set_hashes(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles; a text of fewer words is one shingle."""
    for hashes, shingles, first in shingle_hashes(texts, words):
        for start, end in zip(first[:-1], first[1:]):
            if end - start >= words:
                yield np.unique(shingles[start:end - words + 1])
            else:
                short = hashes[start:end] * SEQUENCE[:end - start]
                yield mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start)) if end > start else short
