"""Whole columns of text as one NumPy array of UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

MIX = np.uint64(0x9E3779B97F4A7C15)


# Bytes are taken in stretches of this length, which bounds the memory of whatever is computed for each of them.
STRETCH = 1 << 20


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins and ends.

    Nulls are empty, and a zero byte after each text keeps it apart from the next.
    """
    filled = pc.binary_join_element_wise(texts.fill_null("").cast(pa.large_binary()), *(pa.scalar(end, pa.large_binary()) for end in (b"", b"\0")))
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset: filled.offset + len(filled) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0]: bounds[-1]], bounds - bounds[0]


def byte_grams(data: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """For every byte, the bucket of the ``size`` bytes (at most 7) that begin there.

    A zero byte ends a text; what follows it does not count.
    """
    padded = np.concatenate((data, np.zeros(size, np.uint8)))
    gram, ended = np.full(len(data), size, dtype=np.uint64), np.zeros(len(data), bool)
    for at in range(size):
        byte = padded[at: at + len(data)]
        ended |= byte == 0
        gram = gram << np.uint64(8) | np.where(ended, 0, byte)
    return (gram * MIX >> np.uint64(40)).astype(np.int64) % buckets


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (rows) between successive bounds; 0 for empty stretches."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=np.float64)
    return out


def stretches(data: np.ndarray, bounds: np.ndarray, ahead: int):
    """The bytes in stretches, each with ``ahead`` more bytes for look-ahead, its own length and the bounds within it."""
    for start in range(0, len(data), STRETCH):
        size = min(STRETCH, len(data) - start)
        yield data[start: start + size + ahead], size, np.clip(bounds - start, 0, size)
