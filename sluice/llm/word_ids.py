"""Tokenising many texts through their distinct words.

Byte-level BPE tokenises every match of its split pattern on its own, so a
block of texts needs each distinct match encoded only once; the ids of the
texts are then gathered from those results.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sluice.llm.utf8 import utf8

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are taken in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 16 << 20

# Their new words are encoded in smaller ones, and they are split and put together in still smaller ones,
# since that takes many bytes for each character.
ENCODED_BYTES = 8 << 20
SPLIT_BYTES = 2 << 20

# Beyond this many words a ``WordTable`` forgets those that its last block did not repeat, which bounds its memory.
REMEMBERED_WORDS = 3 << 17

# Kinds of characters; the last stands for the end of a text.
OTHER, SPACE, LETTER, NUMBER, END = range(5)

# Encodes words: gives all their ids in one array, and where each word's ids begin and end.
EncodeWords = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class Numbering(dict):
    """Numbers new keys in the order in which they are looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def blocks(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """The texts or binaries in order, in slices of bounded size (at least one value each)."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(values):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield values.slice(start, end - start)
        start = end


def gather(flat: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[bounds[p]:bounds[p + 1]]`` for every pick in turn, and each run's length."""
    sizes = bounds[picks + 1] - bounds[picks]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(bounds[picks] - (ends - sizes), sizes)], sizes


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array over one buffer; ``ends`` are the byte offsets where the values end."""
    offsets = np.concatenate(([0], ends)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).cast(pa.binary())


@functools.cache
def kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or anything else, as in ``SPLIT_PATTERN``."""
    every, kind = "".join(map(chr, range(sys.maxunicode + 1))), np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for number, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kind[run.start(): run.end()] = number
    return kind


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All matches of ``SPLIT_PATTERN`` in the texts, in order, with one more word at each text's end, and the places of those.

    A match begins where the kind of character changes.  A blank belongs to the match after it, and any other last
    character of a stretch of white space stands alone, unless the text ends there.
    """
    data, bounds = utf8(texts)
    places = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    ends = np.searchsorted(places, bounds[1:] - 1)
    kind = kinds()[points]
    kind[ends] = END
    changes = np.diff(kind, prepend=END) != 0
    space, blank = kind == SPACE, points == ord(" ")
    last = np.append(space[:-1] & ~space[1:] & (kind[1:] != END), False)
    begins = np.where(space, changes | last, changes & ~np.append(False, blank[:-1]))
    begins[ends] = True
    begins[ends[:-1] + 1] = True
    quotes = np.flatnonzero(begins & (points == ord("'")))
    one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    short = np.isin(one, [ord(letter) for letter in "stmd"])
    long = (one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    begins[quotes[short | long] + 1] = False
    begins[quotes[short] + 2] = begins[quotes[long] + 3] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(places[starts], len(data))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.searchsorted(starts, ends)


class WordTable(Numbering):
    """The ids of the words met so far.  Kept between calls, it encodes common words once in a worker's life."""

    def __init__(self, encode_words: EncodeWords):
        super().__init__()
        self.encode_words, self.flat, self.bounds = encode_words, np.empty(0, np.int64), np.zeros(1, np.int64)

    def keep(self, numbers: np.ndarray) -> None:
        """Forget all words but those with these numbers."""
        words = list(self)
        self.clear()
        for number in numbers.tolist():
            self[words[number]]
        self.flat, sizes = gather(self.flat, self.bounds, numbers)
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))

    def encode(self, texts: pa.Array, kind: str = "<u4") -> pa.Array:
        """Each text's ids as little-endian unsigned integers of the type ``kind``; a null text has none."""
        parts = []
        for block in blocks(texts, ENCODED_BYTES):
            known, split = len(self), []
            for some in blocks(block, SPLIT_BYTES):
                words, ends = split_words(some)
                found = words.dictionary_encode()
                numbers = np.fromiter(map(self.__getitem__, found.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(found.dictionary))
                split.append((np.delete(numbers[found.indices.to_numpy()], ends), np.diff(ends, prepend=-1) - 1))
            flat, bounds = self.encode_words(list(islice(self, known, None)))
            self.bounds = np.concatenate((self.bounds, bounds[1:] + len(self.flat)))
            self.flat = np.concatenate((self.flat, flat))
            uses = np.zeros(len(self), np.int64)
            for picks, words_to in split:
                uses += np.bincount(picks, minlength=len(self))
                ids, sizes = gather(self.flat, self.bounds, picks)
                ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum(words_to)]
                parts.append(binaries(ids.astype(kind), ends * np.dtype(kind).itemsize))
            if len(self) > REMEMBERED_WORDS:
                self.keep(np.flatnonzero(uses > 1))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
