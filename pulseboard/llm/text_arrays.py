"""Words, lines and windows of whole text columns as NumPy arrays.

The functions read the buffers of an Arrow string column directly, so a batch of
documents costs a few vector operations instead of one Python step per word.
A word is a maximal run of characters other than ASCII white space. Equality of
words, lines and windows is equality of 64-bit polynomial hashes.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUE = np.random.default_rng(20240307).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER_ASCII = np.arange(256, dtype=np.uint8)
_LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0..n-1 of a number, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    return h ^ (h >> np.uint64(29))


@dataclass
class Texts:
    """Consecutive documents of a batch; ``offsets`` has one entry more than documents."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    powers: np.ndarray
    inverses: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A to Z in lower case."""
        return replace(self, data=_LOWER_ASCII[self.data])

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Per document, the sum of a number given for each byte."""
        total = np.concatenate(([0], np.cumsum(per_byte, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def byte_sums(self) -> np.ndarray:
        """Prefix sums from which ``span_hash`` takes the hash of any byte range."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * self.powers[: len(self.data)], out=out[1:])
        return out

    def span_hash(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges [start, end)."""
        return mix((sums[end] - sums[start]) * self.inverses[start])


@dataclass
class Words:
    """All words of some texts, in order: their document, byte range and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.doc)

    def counts(self, n_docs: int) -> np.ndarray:
        return np.bincount(self.doc, minlength=n_docs)


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The documents of a string column in slices of bounded size; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(offsets, offsets[cuts[-1]] + SLICE_BYTES, "right")) - 1))
    longest = int(np.diff(offsets[cuts]).max(initial=0))
    powers, inverses = _powers(_BASE, longest + 1), _powers(_INVERSE, longest + 1)
    for at, to in itertools.pairwise(cuts):
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], powers, inverses)


def words_of(texts: Texts, sums: np.ndarray | None = None) -> Words:
    """Find and hash the words of some texts."""
    n = len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    sums = texts.byte_sums() if sums is None else sums
    inside = ~_IS_SPACE[texts.data]
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    doc = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(doc, start, end, texts.span_hash(sums, start, end))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive entries, by combining windows of doubled lengths."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, size, out, done = hashes, 1, None, 0
    while True:
        if length & size:
            part = power[done : done + n]
            out = part.copy() if out is None else mix(out * _STEP + part)
            done += size
        if size * 2 > length:
            return mix(out + np.uint64(length))
        power = mix(power[:-size] * _STEP + power[size:])
        size *= 2


def in_one_doc(doc: np.ndarray, length: int) -> np.ndarray:
    """Whether the window starting at each entry stays inside one document."""
    n = len(doc) - length + 1
    return doc[:n] == doc[length - 1 :] if n > 0 else np.zeros(0, bool)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` entries lie in a window of ``length`` that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + length, n), -1)
    return np.cumsum(edge[:-1]) > 0


def byte_grams(
    texts: Texts, n: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``n`` (up to 8) bytes inside one document as a number, and its document.

    ``wanted`` may rule numbers out before they are copied.
    """
    if len(texts.data) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, width = texts.data.astype(np.uint64), 1
    while width < n:
        step = min(width, n - width)
        codes = codes[:-step] | codes[step:] << np.uint64(8 * step)
        width += step
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    keep = doc[: len(codes)] == doc[n - 1 :]
    if wanted is not None:
        keep &= wanted(codes)
    return codes[keep], doc[: len(codes)][keep]
