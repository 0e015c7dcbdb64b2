"""Vectorised word hashing for operators that read whole texts in Python tasks.

A text is cut into tokens without a Python step per word: runs of letters, digits and
non-ASCII bytes are words, runs of other printable bytes are marks, and everything up to
U+0020 separates. Each token gets a 64-bit polynomial hash of its bytes, taken from one
running sum over the text. Texts are handled in pieces of about half a megabyte, cut only at
white space, so memory does not grow with the length of a text or of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD, MARK = 1, 2
PIECE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, MARK, np.uint8)
    classes[:33] = 0
    classes[127:] = WORD
    for first, last in ((b"0", b"9"), (b"A", b"Z"), (b"a", b"z")):
        classes[first[0] : last[0] + 1] = WORD
    return classes


def _byte_values() -> np.ndarray:
    """A fixed odd 64-bit value per byte; capital A-Z share the value of their small letter."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[:33] = 0
    return values


_CLASSES, _VALUES = _byte_classes(), _byte_values()


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of the hash base and of its inverse, modulo 2**64."""
    for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
        while _POWERS[i].size < size:
            done = _POWERS[i].size
            _POWERS[i] = np.concatenate([_POWERS[i], _POWERS[i] * np.uint64(pow(base, done, 2**64))])
    return _POWERS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


class Tokens(NamedTuple):
    """Tokens of one text: a hash and class each, and for each prefix length asked for the
    hash of the token's first bytes (0 where the token is not longer than that)."""

    hashes: np.ndarray
    classes: np.ndarray
    prefixes: np.ndarray


def _tokens(data: np.ndarray, prefixes: Sequence[int]) -> tuple[np.ndarray, Tokens]:
    """Token start positions and tokens of a byte buffer that begins and ends with a separator."""
    classes = _CLASSES[data]
    change = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    starts = change[classes[change] != 0]
    ends = change[classes[change - 1] != 0]
    up, down = _powers(data.size)
    sums = np.cumsum(_VALUES[data] * up[: data.size], dtype=np.uint64)
    before = sums[starts - 1]
    shift = down[starts]
    heads = np.zeros((len(prefixes), starts.size), np.uint64)
    for row, length in enumerate(prefixes):
        longer = ends - starts > length
        at = starts[longer]
        heads[row, longer] = mix((sums[at + length - 1] - before[longer]) * shift[longer] + np.uint64(length))
    return starts, Tokens(mix((sums[ends - 1] - before) * shift), classes[starts], heads)


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text at white space into pieces of about PIECE_BYTES."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        cut = max(text.rfind(sep, start, start + PIECE_BYTES) for sep in (b" ", b"\n", b"\t"))
        if cut <= start:
            cut = next((i for i in range(start + PIECE_BYTES, len(text)) if text[i] <= 32), len(text))
        yield text[start:cut]
        start = cut
    yield text[start:]


def tokens_of(texts: Sequence[str | None], prefixes: Sequence[int] = ()) -> Iterator[Tokens]:
    """Tokens of each text, in order; a null or blank text has none."""
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if text else b""
        if len(data) > PIECE_BYTES:
            yield from _together(waiting, prefixes)
            waiting, size = [], 0
            parts = [next(_together([piece], prefixes)) for piece in _pieces(data)]
            yield Tokens(*(np.concatenate(column, axis=-1) for column in zip(*parts)))
            continue
        if size + len(data) > PIECE_BYTES:
            yield from _together(waiting, prefixes)
            waiting, size = [], 0
        waiting.append(data)
        size += len(data) + 1
    yield from _together(waiting, prefixes)


def _together(texts: list[bytes], prefixes: Sequence[int]) -> Iterator[Tokens]:
    if not texts:
        return
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    starts, found = _tokens(data, prefixes)
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts, begins)
    for low, high in zip(bounds[:-1], bounds[1:]):
        yield Tokens(found.hashes[low:high], found.classes[low:high], found.prefixes[:, low:high])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that needs much memory per row."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words; a shorter text is one run, no words none."""
    if words.size == 0:
        return words
    length = min(length, words.size)
    total = words[: words.size - length + 1].copy()
    for offset in range(1, length):
        total = total * np.uint64(_BASE) + words[offset : words.size - length + 1 + offset]
    return mix(total)
