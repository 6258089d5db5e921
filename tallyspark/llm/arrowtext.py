"""Texts in Arrow batches as flat NumPy arrays, so that tasks work on bytes and words without a loop per row.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form feed,
carriage return); words never cross rows. Words are compared by 64-bit hashes of their bytes with A-Z
lower-cased. Two of a billion different words share a hash with probability under 0.03.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C13
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can choose a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
        down = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)])
    return up, down


_usual_powers = lru_cache(1)(lambda: _power_table(SLICE_BYTES + 1))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, modulo 2**64, of the hash base and of its inverse."""
    up, down = _usual_powers() if n <= SLICE_BYTES + 1 else _power_table(n)
    return up[:n], down[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values, joined, and the offsets at which values begin and end; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def give_back_memory() -> None:
    """Return freed memory to the system. Spark keeps Python workers between tasks, and idle ones would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, for work that makes a Python object of each value."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    give_back_memory()


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in parts of at most ``SLICE_BYTES`` of text, or one row, with the part's ``text_bytes``."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < len(batch):
            end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            end = min(max(end, at + 1), len(batch))
            part = batch.slice(at, end - at)
            yield part, *text_bytes(part[column])
            at = end
    give_back_memory()


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span, equal for equal bytes wherever they lie."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some texts. ``first[r]`` to ``first[r + 1]`` are those of row ``r``; ``sums`` hashes other spans."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE, breaks: np.ndarray | None = None, lower: bool = True) -> Words:
    """Every word of the texts that ``text_bytes`` returned; ``gaps`` tells for each byte whether it parts words.

    Words also end at the places in ``breaks``. With ``lower`` off, hashes tell A-Z from a-z.
    """
    ink = np.zeros(len(data) + 2, bool)
    ink[1:-1] = ~gaps[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if breaks is not None:
        cut[breaks] = True
    starts = np.flatnonzero(ink[1:] & (~ink[:-1] | cut))
    ends = np.flatnonzero(ink[:-1] & (~ink[1:] | cut))
    sums = prefix_hashes(data, lower)
    return Words(starts, ends, span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), sums)


def runs_of(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` words in a row; the last ``n - 1`` starts are left out."""
    m = max(0, len(word_hashes) - n + 1)
    total = np.full(m, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + word_hashes[i : i + m]
    return mix(total)


def ragged_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, for each ``i`` in turn."""
    total = int(counts.sum())
    skips = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - skips, counts)


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Arrow lists of ``counts[i]`` consecutive ``values`` each."""
    offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew so that no key is spread over two tables; each holds many keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        begins = int(np.flatnonzero(keys == keys[-1])[0])
        if begins or (held and held[-1][key][-1].as_py() != keys[0]):
            if begins:
                held.append(batch.slice(0, begins))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(begins))
    if held:
        yield pa.Table.from_batches(held)
        held = []
    give_back_memory()
